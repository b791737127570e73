WITH hours AS (
  SELECT date_trunc('hour', time) AS time_hour, count(*) AS messages,
         count(*) FILTER (arrived_at < time) AS early,
         count(*) FILTER (arrived_at >= time_minute + INTERVAL 1 MINUTE) AS missed_live,
         list_sort(list(epoch_us(arrived_at) - epoch_us(time))) AS lags
  FROM requests
  GROUP BY 1
)
SELECT * EXCLUDE (lags), lags[(50 * messages + 99) // 100] AS p50_lag_us,
       lags[(99 * messages + 99) // 100] AS p99_lag_us, lags[-1] AS max_lag_us
FROM hours
