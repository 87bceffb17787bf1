-- needs: job_cards, fetch_urls
SELECT job_id, url, coalesce(attempts, 3) AS attempts, status,
       CASE WHEN fetch_urls.attempts IS NULL THEN 'transport_error' ELSE error END AS error, body AS html
FROM (
    SELECT DISTINCT id AS job_id, 'https://jobs.example.com/posting/' || id AS url
    FROM job_cards
    WHERE id IS NOT NULL AND id NOT IN (SELECT job_id FROM detail_pages WHERE html IS NOT NULL)
)
LEFT JOIN fetch_urls USING (url)
