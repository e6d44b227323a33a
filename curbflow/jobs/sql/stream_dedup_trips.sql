SELECT DISTINCT * EXCLUDE (offset_id, arrived_at) FROM trips WHERE start_time IS NOT NULL
