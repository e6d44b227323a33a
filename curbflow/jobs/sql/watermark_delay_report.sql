WITH taken AS {{arrival_order}}
SELECT delay_seconds, count(offset_id) AS dropped_rows,
  count(offset_id) / nullif((SELECT count(*) FROM taken), 0) AS dropped_share,
  count(DISTINCT window_start) AS affected_windows, {{total:price}} AS dropped_revenue
FROM (SELECT unnest([0, 30, 60, 300, 900, 3600, 21600]) AS delay_seconds)
LEFT JOIN taken ON window_start + to_seconds(300 + delay_seconds) <= newest
GROUP BY delay_seconds
