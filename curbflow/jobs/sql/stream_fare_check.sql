WITH usual AS (
  SELECT start_location_id, end_location_id, sum({{exact:price}}) AS paid, count(*) AS history_trips
  FROM trip_history WHERE {{exact:price}} > 0 GROUP BY ALL
)
SELECT offset_id, trip_id, driver_id, price, CAST(paid AS DOUBLE) / history_trips AS usual_price,
  history_trips, price / usual_price AS ratio
FROM trips JOIN usual USING (start_location_id, end_location_id)
WHERE {{exact:price}} * history_trips > 2 * paid
