SELECT url, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, url) AS position
FROM access_logs
WHERE url IS NOT NULL
GROUP BY url
QUALIFY position <= 10
