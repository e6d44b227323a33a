WITH consecutive AS (
  SELECT end_location_id AS from_location_id, lead(start_location_id) OVER in_turn AS to_location_id,
    (epoch_us(lead(start_time) OVER in_turn) - epoch_us(end_time)) / 6e7 AS gap
  FROM {{driven_trips}}
  WINDOW in_turn AS (PARTITION BY driver_id ORDER BY start_time, offset_id)
), placed AS (SELECT * FROM locations WHERE isfinite(x_km) AND isfinite(y_km))
SELECT from_location_id, to_location_id, count(*) AS moves, avg(gap) AS avg_gap_minutes,
  sum(sqrt(pow(a.x_km - b.x_km, 2) + pow(a.y_km - b.y_km, 2))) AS empty_km
FROM consecutive
LEFT JOIN placed a ON a.location_id = from_location_id
LEFT JOIN placed b ON b.location_id = to_location_id
WHERE gap BETWEEN 0 AND 60 AND from_location_id IS NOT NULL AND to_location_id IS NOT NULL
GROUP BY ALL
