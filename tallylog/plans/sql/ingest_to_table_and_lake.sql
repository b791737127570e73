SELECT unnest(['table', 'lake']) AS target, *
FROM (
  SELECT time_bucket, CAST(time AS DATE) AS log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
         sum(bytes)::BIGINT AS total_bytes, sum(latency)::BIGINT AS total_latency
  FROM requests
  GROUP BY ALL
)
