-- The stored requests with the derived columns that many statements need.
SELECT *, coalesce(status >= 400, false) AS is_error,
       coalesce(status BETWEEN 500 AND 599, false) AS is_server_error
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(response, '[\s\v]*[+-]?[0-9]+[\s\v]*')
              THEN TRY_CAST(response AS INTEGER) END AS status,
         regexp_extract(url, '^[^?#]*') AS path,
         array_to_string(list_transform(string_split(path, '/'),
           lambda part: CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END), '/') AS route,
         date_trunc('minute', time) AS time_minute,
         date_trunc('hour', time) AS time_hour,
         CAST(time AS DATE) AS log_date
  FROM access_logs
)
