WITH accepted AS {{accepted_trips}}
SELECT * FROM {{passenger_windows:accepted}} WHERE window_end <= {{watermark:accepted}}
