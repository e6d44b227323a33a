WITH stored AS (SELECT *, CAST(start_time AS DATE) AS day FROM {{history}} WHERE trip_id IS NOT NULL),
fed AS (SELECT *, CAST(start_time AS DATE) AS day FROM trips WHERE trip_id IS NOT NULL),
h AS (SELECT * FROM stored SEMI JOIN fed USING (day)),
f AS (
  SELECT *, count(*) OVER (PARTITION BY trip_id) AS deliveries FROM fed SEMI JOIN stored USING (day)
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, offset_id DESC) = 1
)
SELECT trip_id, count(h.day) AS history_rows, coalesce(max(deliveries), 0) AS feed_rows,
  CASE WHEN feed_rows = 0 THEN 'only_history'
       WHEN history_rows = 0 THEN 'only_feed'
       WHEN bool_and(
         h.driver_id IS NOT DISTINCT FROM f.driver_id
         AND h.passenger_id IS NOT DISTINCT FROM f.passenger_id
         AND h.start_location_id IS NOT DISTINCT FROM f.start_location_id
         AND h.end_location_id IS NOT DISTINCT FROM f.end_location_id
         AND h.distance_km IS NOT DISTINCT FROM f.distance_km
         AND h.duration_min IS NOT DISTINCT FROM f.duration_min
         AND h.price IS NOT DISTINCT FROM f.price) THEN 'same'
       ELSE 'differs' END AS status
FROM h FULL JOIN f USING (trip_id)
GROUP BY trip_id
