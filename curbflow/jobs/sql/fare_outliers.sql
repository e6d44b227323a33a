WITH fares AS (
  SELECT trip_id, start_location_id, end_location_id, {{exact:price}} AS fare FROM {{current_trips}}
  WHERE start_location_id IS NOT NULL AND end_location_id IS NOT NULL AND isfinite(price)
), centred AS (
  SELECT *, quantile_disc(fare, 0.5) OVER (PARTITION BY start_location_id, end_location_id) AS middle FROM fares
), measured AS (
  SELECT *, quantile_disc(abs(fare - middle), 0.5) OVER route AS usual, count(*) OVER route AS trips
  FROM centred WINDOW route AS (PARTITION BY start_location_id, end_location_id)
)
SELECT trip_id, start_location_id, end_location_id, CAST(fare AS DOUBLE) AS price,
  CAST(middle AS DOUBLE) AS median_price, CAST(usual AS DOUBLE) AS spread,
  CAST(fare - middle AS DOUBLE) / spread AS score
FROM measured
WHERE trips >= 5 AND usual > 0 AND abs(fare - middle) > 10 * usual
