WITH kept AS (SELECT * FROM {{driven_trips}} WHERE end_time > start_time)
SELECT a.trip_id, a.driver_id, count(*) AS overlapping_trips,
  count(*) FILTER (a.start_location_id IS DISTINCT FROM b.start_location_id) AS from_elsewhere
FROM kept a JOIN kept b
  ON a.driver_id = b.driver_id AND a.trip_id <> b.trip_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
