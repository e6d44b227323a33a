CAST(coalesce(sum({{exact:$1}}), 0) AS DOUBLE)
