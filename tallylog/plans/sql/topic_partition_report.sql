SELECT msg_partition, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM (
  SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
  FROM log_messages
)
GROUP BY msg_partition
