SELECT max(start_time) - INTERVAL 30 SECOND FROM $1
