SELECT * FROM {{arrival_windows:passenger_id}}
