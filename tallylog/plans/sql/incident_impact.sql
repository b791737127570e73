SELECT incident_id, count(time) AS requests, count(*) FILTER (is_server_error) AS server_errors,
       count(DISTINCT host) FILTER (is_server_error) AS hosts_hit, avg(latency) AS avg_latency
FROM incident_labels
LEFT JOIN logs ON time >= started_at AND (ended_at IS NULL OR time < ended_at)
  AND (url_prefix IS NULL OR starts_with(url, url_prefix))
GROUP BY incident_id
