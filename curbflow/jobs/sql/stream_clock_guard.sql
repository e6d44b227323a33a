WITH delivered AS (
  SELECT *, CAST(arrived_at >= TIMESTAMP '2025-03-17 11:10:00' AS INT) AS delivery
  FROM {{accepted_trips}}
  WHERE date_trunc('millisecond', start_time) <= arrived_at + INTERVAL 30 SECOND
), counted AS {{in_time:delivered}}
SELECT * FROM {{all_windows:counted}} WHERE window_end <= {{watermark:delivered}}
