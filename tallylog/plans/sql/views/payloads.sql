-- Each message with its payload as text, and again as `object` if that is one JSON object.
SELECT *, TRY(decode(value)) AS text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM log_messages
