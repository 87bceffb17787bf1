-- needs: posting_catalog
-- apart: collect_all_page_cards, probe_searches
WITH today AS (
    SELECT id AS job_id,
           first(title ORDER BY search_id, start_offset, pos) FILTER (title IS NOT NULL) AS title,
           first(company ORDER BY search_id, start_offset, pos) FILTER (company IS NOT NULL) AS company,
           first(location ORDER BY search_id, start_offset, pos) FILTER (location IS NOT NULL) AS location
    FROM collect_all_page_cards
    WHERE id IS NOT NULL
    GROUP BY id
), closing AS (
    SELECT search_id
    FROM probe_searches JOIN searches USING (search_id) JOIN collect_all_page_cards USING (search_id)
    WHERE outcome = 'found' AND coalesce(time_posted, 'ALL') = 'ALL'
    GROUP BY search_id, offers
    HAVING count(DISTINCT id) >= offers
)
SELECT job_id, coalesce(today.title, known.title) AS title, coalesce(today.company, known.company) AS company,
       coalesce(today.location, known.location) AS location,
       CASE WHEN known.job_id IS NULL THEN 'new'
            WHEN coalesce(today.title, known.title) IS DISTINCT FROM known.title
                OR coalesce(today.company, known.company) IS DISTINCT FROM known.company
                OR coalesce(today.location, known.location) IS DISTINCT FROM known.location THEN 'changed'
            WHEN today.job_id IS NOT NULL THEN 'open'
            WHEN job_id IN (SELECT id FROM job_cards JOIN closing USING (search_id)) THEN 'closed'
            ELSE 'unconfirmed' END AS status
FROM today FULL JOIN posting_catalog AS known USING (job_id)
