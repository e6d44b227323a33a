WITH marked AS (
  SELECT *, max(end_time) OVER (
    PARTITION BY driver_id ORDER BY start_time, offset_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM {{driven_trips}}
), numbered AS (
  SELECT *,
    count(*) FILTER (start_time > busy_until + INTERVAL 60 MINUTE) OVER so_far AS shift,
    count(*) FILTER (start_time > busy_until) OVER so_far AS spell
  FROM marked
  WINDOW so_far AS (PARTITION BY driver_id ORDER BY start_time, offset_id)
), spells AS (
  SELECT driver_id, shift, min(start_time) AS begins, max(end_time) AS ends, count(*) AS trips,
    coalesce(sum({{exact:price}}), 0) AS earned
  FROM numbered GROUP BY driver_id, shift, spell
)
SELECT driver_id, min(begins) AS shift_start, max(ends) AS shift_end,
  CAST(sum(trips) AS BIGINT) AS trip_count, CAST(sum(earned) AS DOUBLE) AS total_revenue,
  sum(epoch_us(ends) - epoch_us(begins)) / 6e7 AS busy_minutes,
  busy_minutes * 6e7 / nullif(epoch_us(shift_end) - epoch_us(shift_start), 0) AS utilization
FROM spells
GROUP BY driver_id, shift
