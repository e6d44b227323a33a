WITH delivered AS (
  SELECT *,
    CAST(arrived_at >= DATE '2025-03-07' AS INT) + CAST(arrived_at >= DATE '2025-03-15' AS INT) AS delivery
  FROM trips
), counted AS {{in_time:delivered}}
SELECT * FROM {{driver_windows:counted}} WHERE window_end <= {{watermark:delivered}}
