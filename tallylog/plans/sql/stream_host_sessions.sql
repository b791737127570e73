WITH marked AS (
  SELECT *, coalesce(time > lag(time) OVER (PARTITION BY host ORDER BY time) + INTERVAL 30 MINUTES, true) AS opens
  FROM requests
  WHERE host IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY host ORDER BY time) AS visit FROM marked
)
SELECT host, min(time) AS started_at, max(time) AS ended_at, count(*) AS requests,
       sum(bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY host, visit
