WITH accepted AS {{accepted_trips}}
SELECT * FROM {{all_windows:accepted}} WHERE window_end <= {{watermark:accepted}}
