WITH kept AS (
  SELECT location_id, date_trunc('hour', start_time) AS hour_start, trip_id
  FROM {{current_trips}} JOIN locations ON location_id = start_location_id
), calendar AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM kept
), series AS (
  SELECT location_id, location_name, hour_start, count(trip_id) AS pickups
  FROM (FROM locations, calendar) LEFT JOIN kept USING (location_id, hour_start)
  GROUP BY ALL
)
SELECT s.*, e.pickups AS pickups_week_before, s.pickups / nullif(e.pickups, 0) - 1 AS week_change
FROM series s
LEFT JOIN series e ON e.location_id = s.location_id AND e.hour_start = s.hour_start - INTERVAL 168 HOUR
