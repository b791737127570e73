WITH named AS (
  SELECT host, referer, regexp_replace(regexp_extract(
           translate(referer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '^https?://([^/:?#]*)', 1), '^www\.', '') AS name
  FROM access_logs
)
SELECT CASE WHEN coalesce(referer, '') IN ('', '-') THEN '(none)' WHEN name = '' THEN '(other)' ELSE name END AS site,
       count(*) AS requests, count(DISTINCT host) AS hosts, count(*) / sum(count(*)) OVER () AS share
FROM named
GROUP BY 1
