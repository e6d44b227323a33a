TRY_CAST({{json_id:$1}} AS DOUBLE)
