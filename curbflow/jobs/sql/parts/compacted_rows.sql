SELECT * EXCLUDE (object_key, line_no, modified_at), count(*) OVER same AS versions
FROM {{stored_rows}}
WHERE window_start IS NOT NULL
WINDOW same AS (
  PARTITION BY metric_table, driver_id, passenger_id, start_location_id, end_location_id, window_start)
QUALIFY row_number() OVER (same ORDER BY modified_at DESC, object_key DESC, line_no DESC) = 1
