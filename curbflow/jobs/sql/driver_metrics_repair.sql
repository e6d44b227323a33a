WITH cells AS (
  SELECT driver_id, {{window:start_time}} AS window_start,
    count(*) FILTER (arrived_at < {{window:start_time}} + INTERVAL 330 SECOND) AS old_trip_count
  FROM trips GROUP BY ALL
)
SELECT m.*, old_trip_count, CASE WHEN old_trip_count = 0 THEN 'inserted' ELSE 'updated' END AS action
FROM {{driver_windows:trips}} m
JOIN cells c ON c.driver_id IS NOT DISTINCT FROM m.driver_id AND c.window_start = m.window_start
WHERE old_trip_count < trip_count
