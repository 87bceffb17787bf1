-- What a first run (attempts 1 to 3) and a second run (4 to 6) would report for each recorded URL.
WITH tries AS (
    SELECT url, (attempt + 2) // 3 AS run, (attempt - 1) % 3 + 1 AS number, status, body,
           coalesce(status NOT BETWEEN 400 AND 599, false) AS ok,
           CASE WHEN status IS NULL THEN 'transport_error'
                WHEN status NOT IN (429, 500, 502, 503, 504) THEN 'http_error' END AS error
    FROM (SELECT DISTINCT url, unnest(range(1, 7)) AS attempt FROM responses)
    LEFT JOIN (SELECT DISTINCT * FROM responses) USING (url, attempt)
), made AS (
    SELECT * FROM tries QUALIFY number <= coalesce(min(number) FILTER (ok) OVER (PARTITION BY url, run), 3)
)
SELECT url, run::INT AS run, count(*)::INT AS attempts, last(status ORDER BY number) AS status,
       CASE WHEN NOT bool_or(ok) THEN coalesce(arg_max(error, number), 'retries_exhausted') END AS error,
       max(body) FILTER (ok) AS body
FROM made
GROUP BY url, run
