SELECT window_start,
  CAST(coalesce(sum(trip_count) FILTER (metric_table = 'driver'), 0) AS BIGINT) AS driver_trips,
  CAST(coalesce(sum(trip_count) FILTER (metric_table = 'passenger'), 0) AS BIGINT) AS passenger_trips,
  CAST(coalesce(sum(trip_count) FILTER (metric_table = 'location'), 0) AS BIGINT) AS route_trips,
  count(*)
    - count(DISTINCT [driver_id]) FILTER (metric_table = 'driver')
    - count(DISTINCT [passenger_id]) FILTER (metric_table = 'passenger')
    - count(DISTINCT [start_location_id, end_location_id]) FILTER (metric_table = 'location')
    AS repeated_rows,
  CASE WHEN driver_trips <> passenger_trips OR driver_trips <> route_trips THEN 'mismatch'
       WHEN repeated_rows > 0 THEN 'repeated' ELSE 'ok' END AS status
FROM {{stored_rows}}
WHERE window_start IS NOT NULL
GROUP BY window_start
