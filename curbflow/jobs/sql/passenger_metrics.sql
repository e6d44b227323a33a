SELECT * FROM {{passenger_windows:trips}}
