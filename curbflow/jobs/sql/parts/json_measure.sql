CASE WHEN isfinite({{json_number:$1}}) THEN {{json_number:$1}} END
