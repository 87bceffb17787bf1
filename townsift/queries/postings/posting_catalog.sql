-- needs: job_cards
SELECT id AS job_id,
       last(title ORDER BY fetched_at, page_id, pos) FILTER (title IS NOT NULL) AS title,
       last(company ORDER BY fetched_at, page_id, pos) FILTER (company IS NOT NULL) AS company,
       last(location ORDER BY fetched_at, page_id, pos) FILTER (location IS NOT NULL) AS location,
       last(url ORDER BY fetched_at, page_id, pos) FILTER (url IS NOT NULL) AS url,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT search_id) AS searches
FROM job_cards
WHERE id IS NOT NULL
GROUP BY id
