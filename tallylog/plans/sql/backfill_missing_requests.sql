SELECT *, false AS inserted FROM access_logs
UNION ALL
SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, true
FROM requests AS sent
WHERE NOT EXISTS (
  SELECT 1 FROM access_logs AS kept
  WHERE kept.time = sent.time AND kept.host IS NOT DISTINCT FROM sent.host
    AND kept.method IS NOT DISTINCT FROM sent.method AND kept.url IS NOT DISTINCT FROM sent.url)
QUALIFY row_number() OVER (
  PARTITION BY host, time, method, url ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
