WITH today AS (
  SELECT log_date, url, count(*) AS hits FROM logs WHERE time IS NOT NULL AND url IS NOT NULL GROUP BY ALL
), day_before AS (
  SELECT log_date + 1 AS log_date, url, hits FROM today
), compared AS (
  SELECT log_date, url, coalesce(today.hits, 0) AS requests, coalesce(day_before.hits, 0) AS previous_requests,
         requests - previous_requests AS change
  FROM today FULL JOIN day_before USING (log_date, url)
)
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY abs(change) DESC, url) AS position,
       url, requests, previous_requests, change
FROM compared
WHERE change <> 0 AND log_date IN (SELECT log_date FROM today) AND log_date IN (SELECT log_date FROM day_before)
QUALIFY position <= 10
