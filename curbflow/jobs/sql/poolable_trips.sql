WITH kept AS (
  SELECT * FROM {{current_trips}}
  WHERE driver_id IS NOT NULL AND start_time IS NOT NULL
    AND start_location_id IS NOT NULL AND end_location_id IS NOT NULL
), marked AS (
  SELECT *, EXISTS (
    FROM kept b
    WHERE b.start_location_id = a.start_location_id AND b.end_location_id = a.end_location_id
      AND b.driver_id <> a.driver_id
      AND b.start_time BETWEEN a.start_time - INTERVAL 5 MINUTE AND a.start_time + INTERVAL 5 MINUTE
  ) AS poolable
  FROM kept a
)
SELECT CAST(start_time AS DATE) AS trip_date, start_location_id, end_location_id, count(*) AS trip_count,
  count(*) FILTER (poolable) AS poolable_count, {{total:if(poolable, distance_km, NULL)}} AS poolable_km
FROM marked
GROUP BY ALL
