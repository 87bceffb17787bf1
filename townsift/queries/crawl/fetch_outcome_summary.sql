-- needs: fetch_urls
SELECT *, urls / sum(urls) OVER (PARTITION BY endpoint) AS share
FROM (
    SELECT split_part(split_part(url, '/', 4), '?', 1) AS endpoint, coalesce(error, 'ok') AS outcome,
           count(*) AS urls, sum(attempts)::BIGINT AS requests, count(*) FILTER (attempts > 1) AS retried
    FROM fetch_urls
    GROUP BY ALL
)
