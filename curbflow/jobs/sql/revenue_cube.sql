SELECT CAST(grouping(trip_date, start_location_id, vehicle_type) AS INT) AS level,
  trip_date, start_location_id, vehicle_type, count(*) AS trip_count,
  count(DISTINCT passenger_id) AS passengers,
  {{total:distance_km}} AS total_distance, {{total:price}} AS total_revenue
FROM (
  SELECT * REPLACE (coalesce(vehicle_type, 'car') AS vehicle_type), CAST(start_time AS DATE) AS trip_date
  FROM {{current_trips}}
)
GROUP BY CUBE (trip_date, start_location_id, vehicle_type)
HAVING count(*) > 0
