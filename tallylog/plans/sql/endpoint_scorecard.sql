WITH endpoints AS (
  SELECT method, route, count(*) AS requests, count(*) FILTER (is_error) AS errors, errors / requests AS error_rate,
         sum(bytes)::BIGINT AS total_bytes, avg(latency) AS avg_latency,
         list(latency ORDER BY latency) FILTER (latency IS NOT NULL) AS latencies
  FROM logs
  WHERE method IS NOT NULL AND url IS NOT NULL
  GROUP BY method, route
)
SELECT * EXCLUDE (latencies), latencies[(50 * len(latencies) + 99) // 100] AS p50,
       latencies[(95 * len(latencies) + 99) // 100] AS p95, latencies[(99 * len(latencies) + 99) // 100] AS p99
FROM endpoints
