WITH accepted AS {{segment_rows}}, keyed AS (
  SELECT *,
    unnest(['driver', 'passenger', 'region', 'vehicle']) AS segment,
    unnest([driver_id, passenger_id, region, vehicle_type]) AS segment_key
  FROM accepted
)
SELECT segment, segment_key, count(*) AS "count", avg(duration_min) AS avg_duration,
  sum(distance_km) AS total_distance, sum(price) AS total_price,
  {{window:arrived_at}} AS window_start, {{window:arrived_at}} + INTERVAL 5 MINUTE AS window_end
FROM keyed
WHERE {{window:arrived_at}} + INTERVAL 5 MINUTE <= (SELECT max(arrived_at) FROM accepted)
GROUP BY ALL
