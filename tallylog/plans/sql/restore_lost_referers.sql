WITH known AS (
  SELECT host, time, method, url, last(referer ORDER BY arrived_at, msg_partition, msg_offset) AS found
  FROM requests
  WHERE referer IS NOT NULL
  GROUP BY ALL
)
SELECT kept.* REPLACE (coalesce(referer, found) AS referer), kept.referer IS NULL AND found IS NOT NULL AS restored
FROM access_logs AS kept
LEFT JOIN known ON kept.time = known.time AND kept.host IS NOT DISTINCT FROM known.host
  AND kept.method IS NOT DISTINCT FROM known.method AND kept.url IS NOT DISTINCT FROM known.url
