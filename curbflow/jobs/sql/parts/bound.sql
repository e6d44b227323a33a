CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN TRY_CAST($1 AS TIMESTAMP)
     ELSE {{instant:$1}} END
