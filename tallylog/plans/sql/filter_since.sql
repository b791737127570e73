SELECT * FROM access_logs WHERE time >= TIMESTAMP '2025-01-23 21:00:00'
