SELECT last_seen, next_seen, epoch_us(next_seen) - epoch_us(last_seen) AS gap_us,
       date_diff('minute', last_seen, next_seen) - 1 AS empty_minutes
FROM (SELECT lag(time) OVER (ORDER BY time) AS last_seen, time AS next_seen FROM access_logs)
WHERE gap_us > 60000000
