SELECT * FROM {{current_trips}} WHERE driver_id IS NOT NULL AND end_time >= start_time
