SELECT $1, count(*) AS "count", avg(duration_min) AS avg_duration,
  sum(distance_km) AS total_distance, sum(price) AS total_price,
  {{window:arrived_at}} AS window_start, {{window:arrived_at}} + INTERVAL 5 MINUTE AS window_end
FROM {{segment_rows}}
GROUP BY ALL
