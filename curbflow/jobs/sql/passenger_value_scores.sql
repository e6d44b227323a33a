WITH passengers AS (
  SELECT passenger_id, max(start_time) AS last_start_time, count(*) AS trip_count,
    {{total:price}} AS total_spent
  FROM {{current_trips}} WHERE passenger_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_start_time) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY trip_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INT) AS spend_score
FROM passengers
