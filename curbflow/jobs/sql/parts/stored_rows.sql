SELECT object_key, line_no, modified_at,
  split_part(object_key, '-', 1) AS metric_table,
  {{json_id:driver_id}} AS driver_id,
  {{json_id:passenger_id}} AS passenger_id,
  {{json_int:start_location_id}} AS start_location_id,
  {{json_int:end_location_id}} AS end_location_id,
  CAST({{json_int:trip_count}} AS BIGINT) AS trip_count,
  {{json_measure:avg_duration}} AS avg_duration,
  {{json_measure:avg_distance}} AS avg_distance,
  {{json_measure:total_distance}} AS total_distance,
  {{json_measure:total_revenue}} AS total_revenue,
  {{json_measure:total_spent}} AS total_spent,
  try_strptime(doc ->> 'window_start', '%Y-%m-%d %H:%M:%S') AS window_start,
  try_strptime(doc ->> 'window_end', '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT *, {{object:line}} AS doc FROM metric_lines)
WHERE doc IS NOT NULL
  AND regexp_matches(object_key, '^(driver|passenger|location)-metrics-5min/part-')
