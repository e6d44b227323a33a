SELECT * FROM {{arrival_windows:vehicle_type}}
