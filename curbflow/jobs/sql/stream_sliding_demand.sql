WITH spread AS (
  SELECT *, {{window:start_time}} - to_minutes(unnest([0, 5, 10])) AS window_start
  FROM trips WHERE start_time IS NOT NULL
)
SELECT start_location_id, count(*) AS trip_count,
  {{rounded_mean:surge_multiplier}} AS avg_surge, {{rounded_total:price}} AS total_revenue,
  window_start, window_start + INTERVAL 15 MINUTE AS window_end
FROM spread
WHERE window_start + INTERVAL 15 MINUTE <= {{watermark:trips}}
GROUP BY ALL
