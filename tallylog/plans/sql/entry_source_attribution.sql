WITH RECURSIVE seen AS (
  SELECT host, time, url, 'https://app.example' || url AS address, min(referer) AS source
  FROM access_logs
  WHERE host IS NOT NULL AND time IS NOT NULL AND url IS NOT NULL
  GROUP BY ALL
), linked AS (
  SELECT child.*, parent.time AS parent_time,
         coalesce(child.time <= parent.time + INTERVAL 30 MINUTES, false) AS has_parent
  FROM seen AS child
  ASOF LEFT JOIN seen AS parent
    ON parent.host = child.host AND parent.address = child.source AND child.time > parent.time
), traced AS (
  SELECT host, time, url, source, time AS view_time, address, 0 AS depth FROM linked WHERE NOT has_parent
  UNION ALL
  SELECT traced.host, traced.time, traced.url, traced.source, child.time, child.address, depth + 1
  FROM traced
  JOIN linked AS child
    ON has_parent AND child.host = traced.host AND parent_time = view_time AND child.source = traced.address
)
SELECT host, time, url, source, count(*) AS views, max(depth) AS max_depth, max(view_time) AS last_seen
FROM traced
GROUP BY ALL
