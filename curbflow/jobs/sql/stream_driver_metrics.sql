WITH accepted AS {{accepted_trips}}
SELECT * FROM {{driver_windows:accepted}} WHERE window_end <= {{watermark:accepted}}
