WITH kept AS (SELECT * FROM trips WHERE passenger_id IS NOT NULL AND start_time IS NOT NULL),
marked AS (
  SELECT *,
    start_time - lag(start_time) OVER (PARTITION BY passenger_id ORDER BY start_time) AS pause
  FROM kept
), numbered AS (
  SELECT *,
    count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY passenger_id ORDER BY start_time) AS journey
  FROM marked
)
SELECT passenger_id, min(start_time) AS journey_start, max(start_time) + INTERVAL 30 MINUTE AS journey_end,
  count(*) AS trip_count, {{total:price}} AS total_spent
FROM numbered
GROUP BY passenger_id, journey
HAVING journey_end <= {{watermark:kept}}
