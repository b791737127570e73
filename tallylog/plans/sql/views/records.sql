-- Each message with the members of its object as text; of a repeated key the last counts.
WITH members AS (
  SELECT msg_partition, msg_offset, member.key,
         arg_max_null(member.value ->> '$', member.id) AS text, arg_max(member.type, member.id) AS type
  FROM payloads, json_each(object) AS member
  GROUP BY ALL
), fields AS (
  SELECT msg_partition, msg_offset,
         max(text) FILTER (key = 'host') AS host,
         max(text) FILTER (key = 'time') AS time,
         max(text) FILTER (key = 'method') AS method,
         max(text) FILTER (key = 'url') AS url,
         max(text) FILTER (key = 'response') AS response,
         max(text) FILTER (key = 'bytes') AS bytes,
         max(text) FILTER (key = 'referer') AS referer,
         max(text) FILTER (key = 'referrer') AS referrer,
         max(text) FILTER (key = 'useragent') AS useragent,
         TRY_CAST(max(text) FILTER (key = 'latency' AND type IN ('BIGINT', 'UBIGINT')) AS INTEGER) AS latency
  FROM members
  GROUP BY ALL
)
SELECT * FROM payloads LEFT JOIN fields USING (msg_partition, msg_offset)
