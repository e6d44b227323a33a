CAST(round(sum({{exact:$1}}), 2) AS DOUBLE)
