WITH tested AS (
  SELECT CAST(arrived_at AS DATE) AS arrival_date,
    unnest(['missing_id', 'missing_time', 'bad_measure', 'ends_before_start', 'duration_mismatch',
      'unknown_location', 'repeated_trip']) AS rule,
    unnest([
      coalesce(trip_id, '') = '' OR coalesce(driver_id, '') = '' OR coalesce(passenger_id, '') = '',
      start_time IS NULL OR end_time IS NULL,
      NOT coalesce(isfinite(distance_km) AND distance_km >= 0 AND isfinite(duration_min)
        AND duration_min >= 0 AND isfinite(price) AND price >= 0, false),
      end_time < start_time,
      abs({{exact:duration_min}} * 60000000 - (epoch_us(end_time) - epoch_us(start_time))) > 60000000,
      NOT coalesce(start_location_id IN (SELECT location_id FROM locations)
        AND end_location_id IN (SELECT location_id FROM locations), false),
      trip_id IS NOT NULL AND delivery > 1
    ]) AS broken
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at, offset_id) AS delivery FROM trips)
)
SELECT arrival_date, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows
FROM tested
GROUP BY ALL
