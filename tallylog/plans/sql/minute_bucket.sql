SELECT time, time_minute, strftime(time, '%Y-%m-%d-%H-%M') AS time_bucket FROM logs
