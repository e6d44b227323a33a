WITH delivered AS (
  SELECT *, CAST(arrived_at >= TIMESTAMP '2025-03-18 09:00:00' AS INT) AS delivery
  FROM {{accepted_trips}}
), counted AS {{in_time:delivered}}
SELECT * FROM {{driver_windows:counted}} WHERE window_end <= {{watermark:delivered}}
