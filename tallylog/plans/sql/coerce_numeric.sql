SELECT export_id, line_no, text AS written,
       CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS latency
FROM export_lines LEFT JOIN (SELECT * FROM csv_fields WHERE name = 'latency') USING (export_id, line_no)
WHERE line_no > 1 AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*')
