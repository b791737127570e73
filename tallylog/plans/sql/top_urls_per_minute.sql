SELECT time_minute, row_number() OVER (PARTITION BY time_minute ORDER BY count(*) DESC, url) AS position,
       url, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY time_minute) AS share
FROM logs
WHERE time IS NOT NULL AND url IS NOT NULL
GROUP BY time_minute, url
QUALIFY position <= 10
