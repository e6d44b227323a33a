WITH keyed AS (
  SELECT *,
    unnest(['driver', 'passenger', 'region', 'vehicle']) AS segment,
    unnest([driver_id, passenger_id, CAST(start_location_id AS VARCHAR), coalesce(vehicle_type, 'car')])
      AS segment_key
  FROM trips WHERE isfinite(duration_min) AND isfinite(distance_km) AND isfinite(price)
)
SELECT segment, segment_key, count(*) AS "count", {{total:duration_min}} / count(*) AS avg_duration,
  {{total:distance_km}} AS total_distance, {{total:price}} AS total_price
FROM keyed
GROUP BY ALL
