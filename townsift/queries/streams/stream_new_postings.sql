-- needs: job_cards
SELECT id AS job_id, fetched_at AS first_seen, page_id, search_id, title, company, location, url
FROM job_cards
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id, pos) = 1
