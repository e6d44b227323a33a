WITH delivered AS {{current_trips}},
counted AS (
  SELECT * FROM {{history}} ANTI JOIN delivered USING (trip_id)
  UNION ALL BY NAME SELECT * FROM delivered
  UNION ALL BY NAME SELECT * FROM trips WHERE trip_id IS NULL
)
SELECT * FROM {{all_windows:counted}}
