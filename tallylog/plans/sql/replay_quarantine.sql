WITH recovered AS (
  SELECT * REPLACE (arrived_at AS time, strftime(arrived_at, '%Y-%m-%d-%H-%M') AS time_bucket)
  FROM parsed WHERE reason IN ('missing_time', 'bad_time')
), stores AS (
  SELECT 'ingested' AS state, * FROM parsed WHERE reason IS NULL
  UNION ALL BY NAME
  SELECT 'recovered' AS state, * FROM recovered
  UNION ALL BY NAME
  SELECT 'quarantined' AS state, msg_partition, msg_offset, reason
  FROM parsed WHERE reason IN ('empty', 'not_json_object')
)
SELECT msg_partition, msg_offset, state, reason,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM stores
