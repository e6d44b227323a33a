SELECT start_location_id, end_location_id, trip_count, avg_distance, total_revenue,
  window_start, window_end
FROM {{compacted_rows}}
WHERE metric_table = 'location'
  AND window_start >= TIMESTAMP '2025-02-27 06:02:30' AND window_end <= TIMESTAMP '2025-02-27 21:00:00'
