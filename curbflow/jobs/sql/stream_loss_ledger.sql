WITH delivered AS (
  SELECT offset_id, price, reason, if(reason IS NULL, start_time, NULL) AS start_time,
    time_bucket(INTERVAL 6 HOUR, arrived_at) AS delivery
  FROM {{decoded_messages}}
), counted AS (
  FROM {{in_time:delivered}} WHERE reason IS NULL
), judged AS (
  SELECT *, reason IS NULL AND in_time IS NULL AS is_late, if(is_late, price, NULL) AS late_price
  FROM delivered LEFT JOIN (SELECT offset_id, true AS in_time FROM counted) USING (offset_id)
), deliveries AS (
  SELECT delivery, count(*) AS received, count(reason) AS rejected,
    count(*) FILTER (is_late) AS late, {{total:late_price}} AS late_revenue,
    max(max(start_time)) OVER (ORDER BY delivery) AS newest
  FROM judged GROUP BY delivery
)
SELECT delivery AS delivery_start, received, rejected, late, received - rejected - late AS counted,
  late_revenue,
  (SELECT count(*) FROM counted c
   WHERE c.delivery <= d.delivery AND {{window:c.start_time}} + INTERVAL 330 SECOND > d.newest) AS pending
FROM deliveries d
