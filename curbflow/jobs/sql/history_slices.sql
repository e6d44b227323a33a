WITH sliced AS {{slices}}, calendar AS (
  SELECT unnest(generate_series(min(slice_start), max(slice_start), INTERVAL 5 MINUTE)) AS slice_start
  FROM sliced
)
SELECT slice_start, slice_start + INTERVAL 5 MINUTE AS slice_end, count(start_time) AS trip_count
FROM calendar LEFT JOIN sliced USING (slice_start)
GROUP BY ALL
