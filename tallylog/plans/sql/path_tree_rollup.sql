WITH paths AS (
  SELECT is_error, bytes, [part FOR part IN string_split(path, '/') IF part <> ''] AS parts
  FROM logs
  WHERE starts_with(url, '/')
), folders AS (
  SELECT *, unnest(range(len(parts) + 1))::INTEGER AS depth FROM paths
)
SELECT '/' || coalesce(array_to_string(parts[:depth], '/'), '') AS prefix, depth, count(*) AS requests,
       count(*) FILTER (depth = len(parts)) AS own_requests, count(*) FILTER (is_error) AS errors,
       sum(bytes)::BIGINT AS total_bytes
FROM folders
GROUP BY 1, 2
