-- The standing row of every trip at every close, compared with that at the close before.
WITH deliveries AS (
  SELECT trip_id, driver_id, arrived_at, offset_id, CAST(arrived_at AS DATE) AS day,
    coalesce({{exact:price}}, 0) AS credit
  FROM trips WHERE trip_id IS NOT NULL
), closes AS (
  SELECT day AS settlement_date, lead(day) OVER (ORDER BY day) AS next_date
  FROM (SELECT DISTINCT day FROM deliveries)
), standing AS (
  SELECT *, min(day) OVER (PARTITION BY trip_id) = settlement_date AS is_new
  FROM closes JOIN deliveries ON day <= settlement_date
  QUALIFY row_number() OVER (
    PARTITION BY settlement_date, trip_id ORDER BY arrived_at DESC, offset_id DESC) = 1
), sides AS (
  SELECT settlement_date, trip_id, driver_id, is_new, credit, credit AS held FROM standing
  UNION ALL SELECT next_date, trip_id, driver_id, false, -credit, 0 FROM standing
)
SELECT settlement_date, driver_id, count(*) FILTER (is_new) AS new_trips,
  CAST(sum(if(is_new, credit, 0)) AS DOUBLE) AS new_revenue,
  CAST(sum(if(is_new, 0, credit)) AS DOUBLE) AS adjustment,
  CAST(sum(held) AS DOUBLE) AS balance
FROM sides LEFT JOIN (SELECT DISTINCT trip_id, day AS settlement_date, day FROM deliveries)
  USING (trip_id, settlement_date)
GROUP BY settlement_date, driver_id HAVING count(day) > 0
