WITH kept AS (
  SELECT *, lead(start_time) OVER (PARTITION BY driver_id ORDER BY start_time, offset_id) AS next_start
  FROM {{driven_trips}}
), instants AS (
  SELECT *, {{window:end_time}} + to_minutes(5 * unnest(range(8))) AS instant FROM kept
), marks AS (
  SELECT end_location_id AS location_id, instant AS window_start, true AS idle FROM instants
  WHERE instant >= end_time AND instant < end_time + INTERVAL 30 MINUTE
    AND (next_start IS NULL OR instant < next_start)
  UNION ALL SELECT start_location_id, {{window:start_time}}, false FROM kept
)
SELECT location_id, window_start, count(*) FILTER (idle) AS idle_drivers, count(*) FILTER (NOT idle) AS pickups
FROM marks
WHERE location_id IS NOT NULL
GROUP BY ALL
