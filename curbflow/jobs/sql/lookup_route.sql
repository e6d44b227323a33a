SELECT start_location_id, end_location_id, trip_count, avg_distance, total_revenue,
  window_start, window_end
FROM {{stored_rows}}
WHERE metric_table = 'location' AND start_location_id = 0
  AND window_end <= TIMESTAMP '2025-02-28 06:00:00'
