WITH seen AS (
  SELECT host, log_date, min(log_date) OVER (PARTITION BY host) AS cohort_date
  FROM logs
  WHERE host IS NOT NULL AND time IS NOT NULL
), counted AS (
  SELECT cohort_date, (log_date - cohort_date)::INTEGER AS day_offset, count(DISTINCT host) AS hosts
  FROM seen
  GROUP BY ALL
)
SELECT *, hosts / first(hosts) OVER (PARTITION BY cohort_date ORDER BY day_offset) AS share FROM counted
