-- Each message with its typed request columns, and the reason if it is refused.
WITH split AS (
  SELECT * RENAME (time AS sent),
         regexp_extract(time,
           '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?$',
           ['clock', 'sign', 'hours', 'minutes']) AS part
  FROM records
), timed AS (
  SELECT *, TRY_CAST(part.clock AS TIMESTAMP) - to_minutes(coalesce(
              TRY_CAST(part.sign || part.hours AS INTEGER) * 60
              + TRY_CAST(part.sign || part.minutes AS INTEGER), 0)) AS time
  FROM split
)
SELECT msg_partition, msg_offset, arrived_at, value, sent,
       host, time, strftime(time, '%Y-%m-%d-%H-%M') AS time_bucket, method, url, response,
       CASE WHEN regexp_full_match(bytes, '[\s\v]*[+-]?[0-9]+[\s\v]*') THEN TRY_CAST(bytes AS INTEGER) END AS bytes,
       coalesce(referer, referrer) AS referer, useragent, latency,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'not_json_object'
            WHEN sent IS NULL THEN 'missing_time'
            WHEN time IS NULL THEN 'bad_time' END AS reason
FROM timed
