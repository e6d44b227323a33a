SELECT start_location_id, isodow(start_time) >= 6 AS weekend, CAST(hour(start_time) AS INT) AS hour_of_day,
  count(*) AS trip_count, count(*) FILTER (surge_multiplier > 1) AS surged_trips,
  avg(surge_multiplier) AS avg_surge, sum(price) AS total_revenue,
  sum(price - price / surge_multiplier) AS premium
FROM {{current_trips}}
WHERE start_time IS NOT NULL AND isfinite(price) AND price >= 0
  AND isfinite(surge_multiplier) AND surge_multiplier >= 1
GROUP BY ALL
