SELECT offset_id, arrived_at,
  doc ->> 'trip_id' AS trip_id,
  doc ->> 'driver_id' AS driver_id,
  doc ->> 'passenger_id' AS passenger_id,
  {{json_measure:duration_min}} AS duration_min,
  {{json_measure:distance_km}} AS distance_km,
  {{json_measure:price}} AS price,
  CASE WHEN json_exists(doc, 'vehicle_type') THEN doc ->> 'vehicle_type' ELSE 'car' END AS vehicle_type,
  doc ->> 'start_location_id' AS region
FROM (SELECT *, {{object:payload}} AS doc FROM trip_messages)
WHERE list_has_all(json_keys(doc), ['trip_id', 'driver_id', 'passenger_id', 'start_location_id'])
  AND duration_min IS NOT NULL AND distance_km IS NOT NULL AND price IS NOT NULL
