SELECT *, CAST(start_time AS DATE) AS trip_date FROM {{history}}
