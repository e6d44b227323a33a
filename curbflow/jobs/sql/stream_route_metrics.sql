WITH accepted AS {{accepted_trips}}
SELECT * FROM {{route_windows:accepted}} WHERE window_end <= {{watermark:accepted}}
