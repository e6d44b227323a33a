-- Each row with the greatest start time among the rows that arrived before it.
SELECT *, {{window:start_time}} AS window_start,
  max(start_time) OVER (
    ORDER BY arrived_at, offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
FROM trips
WHERE start_time IS NOT NULL
