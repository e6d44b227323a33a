-- The last delivery of each trip.
SELECT * FROM trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, offset_id DESC) = 1
