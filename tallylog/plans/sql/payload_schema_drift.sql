WITH objects AS (
  SELECT *, CAST(arrived_at AS DATE) AS log_date, count(*) OVER (PARTITION BY CAST(arrived_at AS DATE)) AS total
  FROM payloads
  WHERE object IS NOT NULL
), members AS (
  SELECT log_date, total, msg_partition, msg_offset, member.key AS field, arg_max(member.type, member.id) AS type
  FROM objects, json_each(object) AS member
  GROUP BY ALL
), typed AS (
  SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string'
                 WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type
  FROM members
)
SELECT log_date, field, json_type, count(*) AS messages, count(*) / max(total) AS share,
       (field = 'latency' AND json_type = 'number') OR (json_type = 'string' AND field IN (
         'host', 'time', 'method', 'url', 'response', 'bytes', 'referer', 'referrer', 'useragent')) AS expected
FROM typed
GROUP BY log_date, field, json_type
