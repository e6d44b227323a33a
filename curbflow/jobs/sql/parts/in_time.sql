-- The rows of table $1 whose window no earlier `delivery` had closed.
SELECT t.* FROM $1 t JOIN (
  SELECT delivery,
    max(max(start_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM $1 GROUP BY delivery
) USING (delivery)
WHERE newest IS NULL OR {{window:start_time}} + INTERVAL 330 SECOND > newest
