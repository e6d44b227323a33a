SELECT * FROM {{driver_windows:trips}}
