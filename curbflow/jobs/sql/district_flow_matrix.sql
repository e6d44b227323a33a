WITH valid AS (
  SELECT * FROM {{stored_rows}}
  WHERE metric_table = 'location' AND window_start IS NOT NULL AND trip_count > 0
  QUALIFY row_number() OVER (
    PARTITION BY start_location_id, end_location_id, window_start
    ORDER BY modified_at DESC, object_key DESC, line_no DESC) = 1
), flows AS (
  SELECT date_trunc('hour', window_start) AS hour_start,
    coalesce(a.district, 'unknown') AS from_district, coalesce(b.district, 'unknown') AS to_district,
    CAST(sum(trip_count) AS BIGINT) AS trip_count, {{total:total_revenue}} AS total_revenue
  FROM valid
  LEFT JOIN locations a ON a.location_id = start_location_id
  LEFT JOIN locations b ON b.location_id = end_location_id
  GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY hour_start, from_district) AS origin_share
FROM flows
