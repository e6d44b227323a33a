-- Every valid request with every stored row that it matches.
WITH asked AS MATERIALIZED (SELECT * FROM {{requests}} WHERE is_valid),
stored AS MATERIALIZED {{stored_rows}},
pairs AS (
  SELECT r.request_id, r.endpoint, r.entity_id, r.earliest, r.latest, s.*
  FROM asked r JOIN stored s
    ON s.metric_table = r.endpoint
   AND r.entity_id = CASE s.metric_table WHEN 'driver' THEN s.driver_id
                                         WHEN 'passenger' THEN s.passenger_id END
  UNION ALL
  SELECT r.request_id, r.endpoint, r.entity_id, r.earliest, r.latest, s.*
  FROM asked r JOIN stored s ON s.metric_table = r.endpoint
  WHERE r.endpoint = 'location'
    AND (r.start_location_id IS NULL OR r.start_location_id = s.start_location_id)
    AND (r.end_location_id IS NULL OR r.end_location_id = s.end_location_id)
)
SELECT * FROM pairs
WHERE (earliest IS NULL OR window_start >= earliest) AND (latest IS NULL OR window_end <= latest)
