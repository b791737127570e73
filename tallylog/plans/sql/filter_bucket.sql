SELECT * FROM access_logs WHERE time_bucket = '2025-01-23-21-00'
