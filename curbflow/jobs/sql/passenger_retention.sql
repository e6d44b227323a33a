WITH active AS (
  SELECT passenger_id, day, min(day) OVER (PARTITION BY passenger_id) AS cohort_date
  FROM (SELECT DISTINCT passenger_id, CAST(start_time AS DATE) AS day FROM trips)
  WHERE passenger_id IS NOT NULL AND day IS NOT NULL
), cohorts AS (SELECT cohort_date, count(DISTINCT passenger_id) AS cohort_size FROM active GROUP BY ALL),
calendar AS (
  SELECT *, CAST(unnest(generate_series(0, (SELECT max(day) FROM active) - cohort_date)) AS INT) AS day_offset
  FROM cohorts
)
SELECT c.cohort_date, day_offset, cohort_size, count(passenger_id) AS active_passengers,
  count(passenger_id) / cohort_size AS retention
FROM calendar c LEFT JOIN active a ON a.cohort_date = c.cohort_date AND a.day = c.cohort_date + day_offset
GROUP BY 1, 2, 3
