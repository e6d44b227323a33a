SELECT driver_id, count(*) AS trip_count,
  {{total:distance_km}} AS total_distance, {{total:price}} AS total_revenue,
  max(start_time) AS last_start_time,
  last(trip_id ORDER BY start_time, offset_id) AS last_trip_id,
  last(end_location_id ORDER BY start_time, offset_id) AS last_location_id
FROM trips
WHERE driver_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY driver_id
