SELECT time, latency FROM access_logs
