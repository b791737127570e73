SELECT *, CAST(time AS DATE) AS log_date
FROM access_logs
WHERE log_date BETWEEN DATE '2025-01-23' AND DATE '2025-01-24'
