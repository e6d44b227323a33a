WITH calendar AS (
  SELECT unnest(generate_series({{window:min(arrived_at)}}, max(arrived_at), INTERVAL 5 MINUTE)) AS window_start
  FROM trips
), arrivals AS (
  SELECT {{window:arrived_at}} AS window_start, count(*) AS arrived,
    count(*) FILTER ({{window:start_time}} <> {{window:arrived_at}}) AS shifted,
    max(epoch_us(arrived_at) - epoch_us(start_time)) / 1e6 AS lag
  FROM trips GROUP BY ALL
), starts AS (SELECT {{window:start_time}} AS window_start, count(*) AS started FROM trips GROUP BY ALL)
SELECT window_start, coalesce(arrived, 0) AS arrived_rows, coalesce(started, 0) AS started_rows,
  coalesce(shifted, 0) AS shifted_rows, lag AS max_lag_seconds,
  date_diff('minute', max(window_start) FILTER (arrived > 0) OVER (ORDER BY window_start), window_start) // 5
    AS silent_windows
FROM calendar LEFT JOIN arrivals USING (window_start) LEFT JOIN starts USING (window_start)
