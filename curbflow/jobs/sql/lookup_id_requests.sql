SELECT request_id, endpoint, entity_id, trip_count, avg_duration, total_distance,
  CASE endpoint WHEN 'driver' THEN total_revenue ELSE total_spent END AS total_price,
  window_start, window_end
FROM {{request_matches}}
WHERE endpoint <> 'location'
