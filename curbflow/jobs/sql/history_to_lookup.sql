WITH history AS {{history}}
SELECT * FROM {{passenger_windows:history}}
WHERE window_end <= {{watermark:history}}
  AND passenger_id = 'P00001' AND window_start >= TIMESTAMP '2025-03-01 06:02:30'
