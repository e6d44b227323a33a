SELECT * FROM {{route_windows:trips}}
