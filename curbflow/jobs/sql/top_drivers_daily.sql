WITH earnings AS (
  SELECT CAST(start_time AS DATE) AS trip_date, driver_id, count(*) AS trip_count,
    coalesce(sum({{exact:price}}), 0) AS earned
  FROM {{current_trips}} WHERE driver_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
)
SELECT trip_date,
  CAST(row_number() OVER (PARTITION BY trip_date ORDER BY earned DESC, driver_id) AS INT) AS position,
  driver_id, trip_count, CAST(earned AS DOUBLE) AS total_revenue,
  total_revenue / CAST(nullif(sum(earned) OVER (PARTITION BY trip_date), 0) AS DOUBLE) AS revenue_share
FROM earnings
QUALIFY position <= 10
