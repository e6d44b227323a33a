WITH kept AS {{current_trips}}, sides AS (
  SELECT start_location_id AS location_id, date_trunc('hour', start_time) AS hour_start, -1 AS change FROM kept
  UNION ALL SELECT end_location_id, date_trunc('hour', end_time), 1 FROM kept
)
SELECT location_id, hour_start,
  count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
  arrivals - departures AS net_inflow,
  CAST(sum(sum(change)) OVER (PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT)
    AS day_balance
FROM sides
WHERE location_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY location_id, hour_start
