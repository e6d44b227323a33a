SELECT metric_table, driver_id, passenger_id, start_location_id, end_location_id, trip_count,
  avg_duration, avg_distance, total_distance,
  CASE WHEN metric_table <> 'passenger' THEN total_price END AS total_revenue,
  CASE WHEN metric_table = 'passenger' THEN total_price END AS total_spent,
  window_start, window_end
FROM {{all_windows:trips}}
