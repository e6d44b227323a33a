WITH ordered AS {{arrival_order}}, culprits AS (
  SELECT * FROM ordered WHERE newest IS NULL OR start_time > newest
)
SELECT c.offset_id, c.trip_id, c.driver_id,
  (epoch_us(c.start_time) - epoch_us(c.arrived_at)) / 1e6 AS lead_seconds,
  count(*) AS dropped_rows, {{total:t.price}} AS dropped_revenue
FROM ordered t JOIN culprits c ON c.start_time = t.newest
WHERE t.window_start + INTERVAL 330 SECOND <= t.newest
  AND t.window_start + INTERVAL 330 SECOND > t.arrived_at
GROUP BY ALL
