SELECT start_location_id, end_location_id, CAST(hour(start_time) // 6 AS INT) AS day_part,
  count(*) AS trip_count,
  list_sort(list(duration_min))[(trip_count + 1) // 2] AS p50_min,
  list_sort(list(duration_min))[(9 * trip_count + 9) // 10] AS p90_min,
  p90_min / p50_min AS slowdown
FROM {{current_trips}}
WHERE start_time IS NOT NULL AND start_location_id IS NOT NULL AND end_location_id IS NOT NULL
  AND isfinite(duration_min) AND duration_min > 0
GROUP BY 1, 2, 3
