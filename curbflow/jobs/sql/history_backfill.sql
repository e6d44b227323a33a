WITH history AS {{history}}
SELECT * FROM {{all_windows:history}}
