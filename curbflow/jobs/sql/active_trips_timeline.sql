WITH touching AS (
  SELECT start_time, end_time,
    unnest(range({{window:start_time}}, end_time, INTERVAL 5 MINUTE)) AS window_start
  FROM {{current_trips}} WHERE end_time > start_time
), changes AS (
  SELECT window_start, unnest([greatest(start_time, window_start), end_time]) AS instant,
    unnest([1, -1]) AS change
  FROM touching
), peaks AS (
  SELECT window_start, max(active) AS peak FROM (
    SELECT window_start, sum(change) OVER (PARTITION BY window_start ORDER BY instant) AS active FROM changes)
  GROUP BY ALL
)
SELECT window_start, count(*) FILTER (start_time <= window_start) AS active_at_start,
  CAST(max(peak) AS BIGINT) AS peak_active, count(*) AS touching_trips,
  sum(epoch_us(least(end_time, window_start + INTERVAL 5 MINUTE))
    - epoch_us(greatest(start_time, window_start))) / 6e7 AS trip_minutes
FROM touching JOIN peaks USING (window_start)
GROUP BY window_start
