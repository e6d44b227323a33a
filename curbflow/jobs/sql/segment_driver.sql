SELECT * FROM {{arrival_windows:driver_id}}
