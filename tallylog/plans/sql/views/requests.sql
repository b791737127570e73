-- The accepted messages, with their status and minute.
SELECT *,
       CASE WHEN regexp_full_match(response, '[\s\v]*[+-]?[0-9]+[\s\v]*')
            THEN TRY_CAST(response AS INTEGER) END AS status,
       date_trunc('minute', time) AS time_minute
FROM parsed
WHERE reason IS NULL
