WITH valid AS (
  SELECT * FROM {{stored_rows}} WHERE metric_table = 'driver' AND window_start IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY driver_id, window_start ORDER BY modified_at DESC, object_key DESC, line_no DESC) = 1
)
SELECT driver_id, CAST(window_start AS DATE) AS metric_date, count(*) AS active_windows,
  CAST(sum(v.trip_count) AS BIGINT) AS trip_count,
  sum(v.avg_duration * v.trip_count) FILTER (v.trip_count > 0)
    / sum(v.trip_count) FILTER (v.trip_count > 0 AND v.avg_duration IS NOT NULL) AS avg_duration,
  CAST(sum({{exact:total_distance}}) AS DOUBLE) AS total_distance,
  CAST(sum({{exact:total_revenue}}) AS DOUBLE) AS total_revenue
FROM valid v
GROUP BY ALL
