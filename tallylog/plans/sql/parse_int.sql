SELECT response, count(*) AS count, status FROM logs GROUP BY ALL
