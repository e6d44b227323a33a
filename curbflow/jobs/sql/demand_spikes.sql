WITH counts AS (
  SELECT start_location_id, {{window:start_time}} AS window_start, count(*) AS pickups
  FROM {{current_trips}} WHERE start_time IS NOT NULL AND start_location_id IS NOT NULL GROUP BY ALL
)
SELECT *,
  coalesce(sum(pickups) OVER (
    PARTITION BY start_location_id ORDER BY window_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING), 0) / 12 AS baseline,
  (pickups - baseline) / sqrt(baseline + 0.25) AS score
FROM counts
QUALIFY score > 4 AND window_start >= min(window_start) OVER () + INTERVAL 60 MINUTE
