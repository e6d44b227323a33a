WITH kept AS (SELECT * FROM trips WHERE driver_id IS NOT NULL AND start_time IS NOT NULL)
SELECT d.offset_id, d.driver_id, d.end_location_id, p.offset_id AS next_offset_id,
  (epoch_us(p.start_time) - epoch_us(d.end_time)) / 1e6 AS wait_seconds
FROM kept d LEFT JOIN kept p
  ON p.driver_id = d.driver_id AND p.start_location_id = d.end_location_id
 AND p.start_time BETWEEN d.end_time AND d.end_time + INTERVAL 15 MINUTE
WHERE d.end_location_id IS NOT NULL AND d.end_time > d.start_time
  AND d.end_time + INTERVAL 15 MINUTE < {{watermark:kept}}
QUALIFY row_number() OVER (PARTITION BY d.offset_id ORDER BY p.start_time, p.offset_id) = 1
