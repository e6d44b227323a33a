CASE WHEN {{json_measure:$1}} = floor({{json_measure:$1}}) THEN TRY_CAST({{json_measure:$1}} AS INT) END
