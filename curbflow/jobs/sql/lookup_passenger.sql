SELECT passenger_id, trip_count, avg_duration, total_distance, total_spent, window_start, window_end
FROM {{stored_rows}}
WHERE metric_table = 'passenger' AND passenger_id = 'P00001' AND window_start >= DATE '2025-02-27'
