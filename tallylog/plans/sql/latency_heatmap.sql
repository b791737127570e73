WITH bands AS (
  SELECT time_hour,
         coalesce(list_max([1 << bit FOR bit IN range(31) IF (1 << bit) <= latency]), 0)::INTEGER AS band_ms,
         count(*) AS requests
  FROM logs
  WHERE time IS NOT NULL AND latency IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, requests / sum(requests) OVER (PARTITION BY time_hour) AS share,
       sum(requests) OVER (PARTITION BY time_hour ORDER BY band_ms)
         / sum(requests) OVER (PARTITION BY time_hour) AS cumulative_share
FROM bands
