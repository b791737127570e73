WITH thresholds AS (
  SELECT route, list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS threshold
  FROM logs
  WHERE url IS NOT NULL AND latency IS NOT NULL AND time < TIMESTAMP '2025-01-23 12:00:00'
  GROUP BY route
  HAVING count(*) >= 20
), streamed AS (
  SELECT *, array_to_string(list_transform(string_split(regexp_extract(url, '^[^?#]*'), '/'),
              lambda part: CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END), '/') AS route
  FROM requests
  WHERE url IS NOT NULL
)
SELECT msg_partition, msg_offset, time, host, route, latency, threshold
FROM streamed JOIN thresholds USING (route)
WHERE latency > threshold
