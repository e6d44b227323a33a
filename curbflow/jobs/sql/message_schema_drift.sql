WITH objects AS (
  SELECT offset_id, CAST(arrived_at AS DATE) AS arrival_date, {{object:payload}} AS doc,
    count(doc) OVER (PARTITION BY arrival_date) AS of_date
  FROM trip_messages
), entries AS (
  SELECT o.*, e.key AS field, e.type AS kind
  FROM objects o, json_each(o.doc) e
  QUALIFY row_number() OVER (PARTITION BY o.offset_id, e.key ORDER BY e.id DESC) = 1
)
SELECT arrival_date, field,
  CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
       ELSE lower(kind) END AS json_type,
  count(*) AS message_count, count(*) / max(of_date) AS share, min(offset_id) AS first_offset,
  field IN ('trip_id', 'driver_id', 'passenger_id', 'start_time', 'end_time', 'start_location_id',
    'end_location_id', 'distance_km', 'duration_min', 'price', 'surge_multiplier', 'vehicle_type') AS declared
FROM entries
GROUP BY ALL
