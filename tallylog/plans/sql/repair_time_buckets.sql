SELECT kept.* REPLACE (strftime(time, '%Y-%m-%d-%H-%M') AS time_bucket), kept.time_bucket AS old_bucket,
       kept.time_bucket IS DISTINCT FROM strftime(time, '%Y-%m-%d-%H-%M') AS repaired
FROM access_logs AS kept
