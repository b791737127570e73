WITH RECURSIVE probes AS (
  SELECT host, url
  FROM logs
  WHERE status = 404 AND host IS NOT NULL AND url IS NOT NULL
    AND url NOT IN (SELECT url FROM logs WHERE status BETWEEN 200 AND 399 AND url IS NOT NULL)
), links AS (
  SELECT DISTINCT one.host, other.host AS neighbour FROM probes AS one JOIN probes AS other USING (url)
), reach AS (
  SELECT host, neighbour FROM links
  UNION
  SELECT reach.host, links.neighbour FROM reach JOIN links ON links.host = reach.neighbour
), members AS (
  SELECT host, min(neighbour) AS group_host FROM reach GROUP BY host
), sizes AS (
  SELECT group_host, count(DISTINCT host) AS group_size, count(DISTINCT url) AS group_urls
  FROM members JOIN probes USING (host)
  GROUP BY group_host
)
SELECT host, group_host, group_size, group_urls, count(*) AS probes
FROM probes JOIN members USING (host) JOIN sizes USING (group_host)
GROUP BY ALL
