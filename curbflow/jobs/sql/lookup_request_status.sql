SELECT request_id,
  CASE WHEN NOT is_valid THEN 'invalid' WHEN matches > 0 THEN 'ok' ELSE 'not_found' END AS status,
  CASE WHEN is_valid THEN coalesce(matches, 0) END AS row_count
FROM {{requests}}
LEFT JOIN (SELECT request_id, count(*) AS matches FROM {{request_matches}} GROUP BY ALL) USING (request_id)
