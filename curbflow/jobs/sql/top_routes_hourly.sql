WITH ranked AS (
  SELECT hour_start,
    CAST(row_number() OVER (
      PARTITION BY hour_start ORDER BY count(*) DESC, start_location_id, end_location_id) AS INT) AS position,
    start_location_id, end_location_id, count(*) AS trip_count, {{total:price}} AS total_revenue
  FROM (SELECT *, date_trunc('hour', start_time) AS hour_start FROM trips)
  WHERE start_time IS NOT NULL AND start_location_id IS NOT NULL AND end_location_id IS NOT NULL
  GROUP BY hour_start, start_location_id, end_location_id
)
SELECT r.*, e.position AS previous_position
FROM ranked r LEFT JOIN ranked e
  ON e.hour_start = r.hour_start - INTERVAL 1 HOUR
 AND e.start_location_id = r.start_location_id AND e.end_location_id = r.end_location_id
WHERE r.position <= 5
