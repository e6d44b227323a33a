-- Text as JSON if it is one object, else null.
CASE WHEN json_valid($1) THEN CASE WHEN json_type($1) = 'OBJECT' THEN CAST($1 AS JSON) END END
