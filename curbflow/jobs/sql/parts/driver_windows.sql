-- The metrics of table $1.
SELECT driver_id,
  count(*) AS trip_count,
  {{rounded_mean:duration_min}} AS avg_duration,
  {{rounded_total:distance_km}} AS total_distance,
  {{rounded_total:price}} AS total_revenue,
  {{window:start_time}} AS window_start,
  {{window:start_time}} + INTERVAL 5 MINUTE AS window_end
FROM $1
WHERE start_time IS NOT NULL
GROUP BY ALL
