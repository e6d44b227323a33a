SELECT * EXCLUDE (arrived_at), count(*) OVER trip AS deliveries,
  min(arrived_at) OVER trip AS first_arrived_at, count(DISTINCT [price]) OVER trip > 1 AS revised
FROM trips
WINDOW trip AS (PARTITION BY trip_id, CASE WHEN trip_id IS NULL THEN offset_id END)
QUALIFY row_number() OVER (trip ORDER BY arrived_at DESC, offset_id DESC) = 1
