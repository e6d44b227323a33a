SELECT metric_table, driver_id, passenger_id, start_location_id, end_location_id, trip_count,
  avg_duration, avg_distance, total_distance, coalesce(total_revenue, total_spent) AS total_price,
  window_start, window_end
FROM (
  SELECT 'driver' AS metric_table, * FROM {{driver_windows:$1}}
  UNION ALL BY NAME SELECT 'passenger' AS metric_table, * FROM {{passenger_windows:$1}}
  UNION ALL BY NAME SELECT 'location' AS metric_table, * FROM {{route_windows:$1}}
)
