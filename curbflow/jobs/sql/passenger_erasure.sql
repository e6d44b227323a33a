WITH searched AS (
  SELECT 'trips' AS source_table, offset_id AS row_id, trip_id AS row_ref, passenger_id AS text FROM trips
  UNION ALL SELECT 'trip_history', NULL, trip_id, passenger_id FROM trip_history
  UNION ALL SELECT 'trip_messages', offset_id, NULL, payload FROM trip_messages
  UNION ALL SELECT 'metric_lines', line_no, object_key, line FROM metric_lines
  UNION ALL SELECT 'lookup_requests', request_id, NULL, entity_id FROM lookup_requests
), marked AS (
  SELECT *, list_transform(
    regexp_extract_all(text, '[A-Za-z0-9]+|[^A-Za-z0-9]+'),
    lambda run: {'run': run, 'listed': upper(run) IN ('P00001', 'P00042', 'P03415')}) AS runs
  FROM searched
)
SELECT source_table, row_id, row_ref,
  array_to_string(list_transform(runs, lambda x: if(x.listed, 'ERASED', x.run)), '') AS new_text,
  len(list_filter(runs, lambda x: x.listed)) AS mentions
FROM marked WHERE mentions > 0
