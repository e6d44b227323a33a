WITH messages AS (
  SELECT *, {{window:start_time}} AS window_start,
    1 + CAST(start_time >= TIMESTAMP '2025-03-01 08:02:30' AS INT)
      + CAST(start_time >= TIMESTAMP '2025-03-02 18:02:30' AS INT) AS publish
  FROM {{history}} WHERE start_time IS NOT NULL
), publishes AS (
  SELECT publish, max(start_time) AS newest FROM messages GROUP BY publish
), windows AS (
  SELECT window_start, count(*) AS published,
    count(DISTINCT [driver_id]) AS drivers,
    count(DISTINCT [passenger_id]) AS passengers,
    count(DISTINCT [start_location_id, end_location_id]) AS routes
  FROM messages GROUP BY window_start
), judged AS (
  SELECT *,
    (SELECT min(publish) FROM publishes WHERE newest >= window_start + INTERVAL 330 SECOND) AS closed_by
  FROM windows
)
SELECT window_start, published, closed_by,
  if(closed_by IS NULL, 0, drivers) AS driver_rows,
  if(closed_by IS NULL, 0, passengers) AS passenger_rows,
  if(closed_by IS NULL, 0, routes) AS route_rows,
  if(closed_by IS NULL, 0, published) AS driver_trips,
  driver_trips AS passenger_trips,
  driver_trips AS route_trips
FROM judged
