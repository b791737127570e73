WITH agents AS (
  SELECT *, translate(trim(useragent, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS agent,
         regexp_extract(agent, '^[^/ ]*') AS name
  FROM logs
)
SELECT CASE WHEN coalesce(name, '') IN ('', '-') THEN '(none)' ELSE name END AS family,
       CASE WHEN agent LIKE '%bot%' OR agent LIKE '%crawler%' THEN 'bot'
            WHEN agent LIKE '%tablet%' THEN 'tablet'
            WHEN agent LIKE '%mobile%' THEN 'mobile'
            WHEN agent LIKE '%desktop%' THEN 'desktop' ELSE 'other' END AS device,
       count(*) AS requests, count(DISTINCT host) AS hosts, avg(is_error::INTEGER) AS error_rate,
       avg(latency) AS avg_latency
FROM agents
GROUP BY 1, 2
