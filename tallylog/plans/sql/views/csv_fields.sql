-- One row per field of each export line without an unclosed quote, named by the file's header.
WITH split AS (
  SELECT export_id, line_no,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1) AS fields
  FROM export_lines
  WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*')
), raw AS (
  SELECT export_id, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split
), texts AS (
  SELECT *, nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS text
  FROM raw
), header AS (
  SELECT export_id, text AS name, min(place) AS place FROM texts WHERE line_no = 1 GROUP BY ALL
)
SELECT export_id, line_no, name, text FROM texts JOIN header USING (export_id, place) WHERE line_no > 1
