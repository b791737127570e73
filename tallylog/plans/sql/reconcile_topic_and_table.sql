WITH sides AS (
  SELECT host, time, method, url, 'topic' AS side FROM requests
  UNION ALL
  SELECT host, time, method, url, 'table' FROM access_logs WHERE time IS NOT NULL
), counted AS (
  SELECT host, time, method, url, count(*) FILTER (side = 'topic') AS sent, count(*) FILTER (side = 'table') AS kept
  FROM sides
  GROUP BY ALL
)
SELECT date_trunc('hour', time) AS time_hour, sum(sent)::BIGINT AS topic_rows, sum(kept)::BIGINT AS table_rows,
       count(*) FILTER (sent > 0 AND kept > 0) AS in_both,
       count(*) FILTER (kept = 0) AS only_topic, count(*) FILTER (sent = 0) AS only_table
FROM counted
GROUP BY ALL
