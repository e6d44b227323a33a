-- The metrics of table $1.
SELECT start_location_id, end_location_id,
  count(*) AS trip_count,
  {{rounded_mean:distance_km}} AS avg_distance,
  {{rounded_total:price}} AS total_revenue,
  {{window:start_time}} AS window_start,
  {{window:start_time}} + INTERVAL 5 MINUTE AS window_end
FROM $1
WHERE start_time IS NOT NULL
GROUP BY ALL
