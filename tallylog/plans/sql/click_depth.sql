WITH RECURSIVE clicks AS (
  SELECT DISTINCT regexp_extract(referer[len('https://app.example') + 1:], '^[^?#]*') AS source, path AS target
  FROM logs
  WHERE starts_with(referer, 'https://app.example/') AND source <> target
), reached (page, depth, via) USING KEY (page) AS (
  SELECT '/', 0, NULL::VARCHAR
  UNION ALL
  SELECT target, min(depth) + 1, min(source)
  FROM reached JOIN clicks ON source = page
  WHERE target NOT IN (SELECT page FROM recurring.reached)
  GROUP BY target
)
SELECT page, depth, via
FROM (SELECT source AS page FROM clicks UNION SELECT target FROM clicks)
LEFT JOIN reached USING (page)
