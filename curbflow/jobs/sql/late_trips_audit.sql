SELECT offset_id, trip_id, price, window_start, newest - INTERVAL 30 SECOND AS watermark,
  (epoch_us(watermark) - epoch_us(window_start + INTERVAL 5 MINUTE)) // 1000 AS missed_by_ms
FROM {{arrival_order}}
WHERE window_start + INTERVAL 330 SECOND <= newest
