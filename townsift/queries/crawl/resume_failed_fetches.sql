-- needs: fetch_urls
SELECT * FROM fetch_runs WHERE run = 1 AND error IS NULL
UNION ALL
SELECT * REPLACE (attempts + 3 AS attempts) FROM fetch_runs
WHERE run = 2 AND url IN (SELECT url FROM fetch_urls WHERE error IS NOT NULL)
