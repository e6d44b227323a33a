WITH kept AS (
  SELECT * FROM trips
  WHERE start_time IS NOT NULL AND start_location_id IS NOT NULL AND isfinite(surge_multiplier)
), surging AS (
  SELECT start_location_id, {{window:start_time}} AS window_start, count(*) AS trips,
    max({{exact:surge_multiplier}}) AS peak
  FROM kept GROUP BY ALL
  HAVING sum({{exact:surge_multiplier}}) >= 1.5 * count(*)
), runs AS (
  SELECT *,
    window_start - to_minutes(5 * row_number() OVER (PARTITION BY start_location_id ORDER BY window_start)) AS run
  FROM surging
)
SELECT start_location_id, min(window_start) AS episode_start,
  max(window_start) + INTERVAL 5 MINUTE AS episode_end,
  CAST(sum(trips) AS BIGINT) AS trip_count, CAST(max(peak) AS DOUBLE) AS peak_surge
FROM runs
GROUP BY start_location_id, run
HAVING count(*) >= 2 AND episode_end + INTERVAL 5 MINUTE <= {{watermark:kept}}
