WITH hits AS (
  SELECT host, time, url FROM logs WHERE status BETWEEN 200 AND 399 AND host IS NOT NULL AND time IS NOT NULL
), home AS (
  SELECT host, min(time) AS reached FROM hits WHERE url = '/' GROUP BY host
), signup AS (
  SELECT host, min(time) AS reached FROM hits JOIN home AS done USING (host)
  WHERE url = '/account/signup' AND time > done.reached GROUP BY host
), signin AS (
  SELECT host, min(time) AS reached FROM hits JOIN signup AS done USING (host)
  WHERE url = '/account/signin' AND time > done.reached GROUP BY host
), account AS (
  SELECT host, min(time) AS reached FROM hits JOIN signin AS done USING (host)
  WHERE url = '/account' AND time > done.reached GROUP BY host
), dates AS (
  SELECT CAST(home.reached AS DATE) AS start_date,
         [count(*), count(signup.reached), count(signin.reached), count(account.reached)] AS through
  FROM home LEFT JOIN signup USING (host) LEFT JOIN signin USING (host) LEFT JOIN account USING (host)
  GROUP BY 1
)
SELECT start_date, step, ['/', '/account/signup', '/account/signin', '/account'][step] AS url,
       through[step] AS hosts, through[step] / through[1] AS share
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM dates)
