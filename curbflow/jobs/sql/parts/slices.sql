SELECT *,
  min(start_time) OVER () + to_microseconds(
    (epoch_us(start_time) - epoch_us(min(start_time) OVER ())) // 300000000 * 300000000) AS slice_start
FROM {{history}}
WHERE start_time IS NOT NULL
