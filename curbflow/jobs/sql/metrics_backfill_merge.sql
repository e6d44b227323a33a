WITH history AS {{history}}, fresh AS {{driver_windows:history}}, stored AS (
  SELECT driver_id, trip_count, avg_duration, total_distance, total_revenue, window_start, window_end
  FROM {{stored_rows}} WHERE metric_table = 'driver'
)
SELECT *, 'kept' AS action FROM stored s
ANTI JOIN fresh f ON s.driver_id IS NOT DISTINCT FROM f.driver_id AND s.window_start = f.window_start
UNION ALL
SELECT *,
  CASE WHEN EXISTS (
    FROM stored s WHERE s.driver_id IS NOT DISTINCT FROM f.driver_id AND s.window_start = f.window_start
  ) THEN 'replaced' ELSE 'inserted' END
FROM fresh f
