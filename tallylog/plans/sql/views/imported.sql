-- The export lines that have a valid time, as typed requests.
WITH named AS (
  SELECT export_id, line_no,
         max(text) FILTER (name = 'host') AS host,
         regexp_extract(max(text) FILTER (name = 'time'),
           '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?$',
           ['clock', 'sign', 'hours', 'minutes']) AS part,
         max(text) FILTER (name = 'method') AS method,
         max(text) FILTER (name = 'url') AS url,
         max(text) FILTER (name = 'response') AS response,
         max(text) FILTER (name = 'bytes' AND regexp_full_match(text, '\s*[+-]?\d+\s*')) AS bytes,
         max(text) FILTER (name = 'referer') AS referer,
         max(text) FILTER (name = 'useragent') AS useragent,
         max(text) FILTER (name = 'latency'
           AND regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS latency
  FROM csv_fields
  GROUP BY export_id, line_no
), timed AS (
  SELECT *, TRY_CAST(part.clock AS TIMESTAMP) - to_minutes(coalesce(
              TRY_CAST(part.sign || part.hours AS INTEGER) * 60
              + TRY_CAST(part.sign || part.minutes AS INTEGER), 0)) AS time
  FROM named
)
SELECT export_id, line_no, host, time, strftime(time, '%Y-%m-%d-%H-%M') AS time_bucket, method, url, response,
       TRY_CAST(bytes AS INTEGER) AS bytes, referer, useragent,
       TRY_CAST(trunc(TRY_CAST(latency AS DOUBLE)) AS INTEGER) AS latency
FROM timed
WHERE time IS NOT NULL
