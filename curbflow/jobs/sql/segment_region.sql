SELECT * FROM {{arrival_windows:region}}
