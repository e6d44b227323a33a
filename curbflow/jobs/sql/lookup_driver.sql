SELECT driver_id, trip_count, avg_duration, total_distance, total_revenue, window_start, window_end
FROM {{stored_rows}}
WHERE metric_table = 'driver' AND driver_id = 'D0001'
  AND window_start >= TIMESTAMP '2025-02-26 06:02:30' AND window_end <= TIMESTAMP '2025-02-28 08:00:00'
