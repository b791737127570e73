SELECT log_date, count(*) AS requests,
       count(*) - count(DISTINCT row(host, time, time_bucket, method, url, response, bytes, referer, useragent, latency)) AS repeats,
       count(*) FILTER (coalesce(host, '') IN ('', '-')) AS missing_host,
       count(*) FILTER (coalesce(url, '') IN ('', '-')) AS missing_url,
       count(*) FILTER (coalesce(method, '') NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'HEAD', 'OPTIONS', 'PATCH')) AS bad_method,
       count(*) FILTER (status IS NULL OR status NOT BETWEEN 100 AND 599) AS bad_status,
       count(*) FILTER (bytes IS NULL OR bytes < 0) AS bad_bytes,
       count(*) FILTER (latency IS NULL OR latency < 1) AS bad_latency,
       count(*) FILTER (referer IS NULL) AS null_referer,
       count(*) FILTER (time_bucket IS DISTINCT FROM strftime(time, '%Y-%m-%d-%H-%M')) AS wrong_bucket
FROM logs
GROUP BY log_date
