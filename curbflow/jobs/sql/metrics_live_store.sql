WITH own_fields AS (
  SELECT * REPLACE (
    if(metric_table = 'driver', driver_id, NULL) AS driver_id,
    if(metric_table = 'passenger', passenger_id, NULL) AS passenger_id,
    if(metric_table = 'location', start_location_id, NULL) AS start_location_id,
    if(metric_table = 'location', end_location_id, NULL) AS end_location_id,
    if(metric_table != 'location', avg_duration, NULL) AS avg_duration,
    if(metric_table = 'location', avg_distance, NULL) AS avg_distance,
    if(metric_table != 'location', total_distance, NULL) AS total_distance,
    if(metric_table != 'passenger', total_revenue, NULL) AS total_revenue,
    if(metric_table = 'passenger', total_spent, NULL) AS total_spent)
  FROM {{stored_rows}}
), latest AS (
  SELECT * EXCLUDE (object_key, line_no, modified_at), count(*) OVER same AS versions,
    CASE WHEN modified_at < TIMESTAMP '2025-02-27 08:00:00' THEN 1
      WHEN modified_at < TIMESTAMP '2025-02-27 13:00:00' THEN 2 END AS compacted_by
  FROM own_fields
  WINDOW same AS (
    PARTITION BY metric_table, driver_id, passenger_id, start_location_id, end_location_id, window_start)
  QUALIFY row_number() OVER (same ORDER BY modified_at DESC, object_key DESC, line_no DESC) = 1
)
FROM latest
WHERE window_start >= TIMESTAMP '2025-02-27 00:00:00' AND window_end <= TIMESTAMP '2025-02-28 00:00:00'
