SELECT start_location_id, date_trunc('hour', window_start) AS hour_start, count(*) AS route_windows,
  CAST(sum(trip_count) AS BIGINT) AS trip_count, {{total:total_revenue}} AS total_revenue,
  max(trip_count) AS peak_route_trips
FROM {{route_windows:trips}}
WHERE date_trunc('hour', window_start) + INTERVAL 1 HOUR <= {{watermark:trips}}
GROUP BY ALL
