-- A measure as a six-place decimal; null unless it is finite.
CASE WHEN isfinite($1) THEN CAST($1 AS DECIMAL(28, 6)) END
