WITH marked AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY host ORDER BY requested_at)) AS gap
    FROM (SELECT DISTINCT split_part(url, '/', 3) AS host, url, attempt, requested_at FROM responses WHERE status = 429)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY host ORDER BY requested_at) AS burst FROM marked
)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(DISTINCT url) AS urls
FROM numbered
GROUP BY host, burst
