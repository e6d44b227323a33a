WITH windows AS (
  SELECT driver_id, {{window:start_time}} AS window_start, count(*) AS trip_count,
    coalesce(sum({{exact:price}}), 0) AS earned
  FROM trips WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT driver_id, window_start, trip_count,
  CAST(sum(trip_count) OVER last_hour AS BIGINT) AS hour_trips,
  CAST(sum(earned) OVER last_hour AS DOUBLE) AS hour_revenue,
  CAST(sum(earned) OVER today AS DOUBLE) AS day_revenue,
  lag(window_start) OVER (PARTITION BY driver_id ORDER BY window_start) AS previous_window_start
FROM windows
WINDOW last_hour AS (PARTITION BY driver_id ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING),
  today AS (PARTITION BY driver_id, CAST(window_start AS DATE) ORDER BY window_start)
