SELECT * REPLACE ({{instant:start_time}} AS start_time) FROM trip_history
