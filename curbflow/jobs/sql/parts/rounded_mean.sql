-- Whole-number division, so that ties round away from zero exactly.
sign(sum({{exact:$1}})) * CAST(
  (CAST(abs(sum({{exact:$1}})) * 1000000 AS HUGEINT) + 5000 * count({{exact:$1}}))
  // (10000 * nullif(count({{exact:$1}}), 0)) AS DOUBLE) / 100
