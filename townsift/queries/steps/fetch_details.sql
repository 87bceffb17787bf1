-- needs: fetch_urls
SELECT job_id, url, coalesce(attempts, 3) AS attempts, status,
       CASE WHEN fetch_urls.attempts IS NULL THEN 'transport_error' ELSE error END AS error, body AS html
FROM (SELECT job_id, 'https://jobs.example.com/posting/' || job_id AS url FROM job_labels)
LEFT JOIN fetch_urls USING (url)
