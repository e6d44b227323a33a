WITH RECURSIVE links AS (
  SELECT driver_id, passenger_id FROM {{current_trips}}
  WHERE driver_id IS NOT NULL AND passenger_id IS NOT NULL
  GROUP BY driver_id, passenger_id
  QUALIFY count(*) >= 3 AND 5 * count(*) >= sum(count(*)) OVER (PARTITION BY passenger_id)
), reach AS (
  SELECT driver_id, driver_id AS other FROM links
  UNION
  SELECT r.driver_id, b.driver_id
  FROM reach r JOIN links a ON a.driver_id = r.other JOIN links b ON b.passenger_id = a.passenger_id
), named AS (SELECT driver_id, min(other) AS ring_id FROM reach GROUP BY ALL),
members AS (
  SELECT 'driver' AS role, driver_id AS member_id, ring_id FROM named
  UNION SELECT 'passenger', passenger_id, ring_id FROM links JOIN named USING (driver_id)
)
SELECT *,
  count(*) FILTER (role = 'driver') OVER (PARTITION BY ring_id) AS ring_drivers,
  count(*) FILTER (role = 'passenger') OVER (PARTITION BY ring_id) AS ring_passengers
FROM members
