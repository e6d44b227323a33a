-- ISO-8601 text as a UTC timestamp; null if it is anything else.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?') THEN
  TRY_CAST(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
  - to_minutes(coalesce(
      TRY_CAST(regexp_extract($1, '([+-]\d\d):\d\d$', 1) AS INT) * 60
      + TRY_CAST(regexp_extract($1, '([+-])\d\d:\d\d$', 1) || right($1, 2) AS INT), 0))
END
