time_bucket(INTERVAL 5 MINUTE, $1)
