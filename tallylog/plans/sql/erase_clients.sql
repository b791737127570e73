WITH listed AS (
  SELECT DISTINCT host FROM host_labels WHERE host NOT IN ('-', '')
), quoted AS (
  -- As text, a blob spells each double quote and each byte outside ASCII as an escape.
  SELECT msg_partition, msg_offset, unnest(string_split(value::VARCHAR, '\x22')[2:-2]) AS part
  FROM log_messages
), named AS (
  SELECT msg_partition, msg_offset FROM requests SEMI JOIN listed USING (host)
  UNION
  SELECT msg_partition, msg_offset FROM quoted SEMI JOIN listed ON part = encode(host)::VARCHAR
)
SELECT 'table' AS store, * FROM access_logs ANTI JOIN listed USING (host)
UNION ALL BY NAME
SELECT 'archive' AS store, msg_partition, msg_offset, arrived_at, value
FROM log_messages ANTI JOIN named USING (msg_partition, msg_offset)
