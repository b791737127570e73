SELECT time_minute - to_minutes(back) AS window_start, window_start + INTERVAL 5 MINUTES AS window_end,
       count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       server_errors / count(*) AS error_rate
FROM (SELECT time_minute, status, unnest(range(5)) AS back FROM requests)
GROUP BY 1
HAVING server_errors >= 3 AND 10 * server_errors >= count(*)
