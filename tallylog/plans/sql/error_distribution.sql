SELECT response, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, response) AS position
FROM logs
WHERE is_error
GROUP BY response
