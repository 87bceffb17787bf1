-- needs: posting_catalog
WITH RECURSIVE spokes AS (
    SELECT DISTINCT id AS one, min(id) OVER (PARTITION BY lower(title), lower(company), lower(location)) AS other
    FROM job_cards
    WHERE id IS NOT NULL AND title <> '' AND company <> '' AND location <> ''
), edges AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
), reached(job_id, origin) AS (
    SELECT job_id, job_id FROM posting_catalog
    UNION
    SELECT other, origin FROM reached JOIN edges ON job_id = one WHERE origin < other
)
SELECT job_id, family_id, count(*) OVER kin AS family_size, min(first_seen) OVER kin AS family_first_seen
FROM (SELECT job_id, min(origin) AS family_id FROM reached GROUP BY job_id) JOIN posting_catalog USING (job_id)
WINDOW kin AS (PARTITION BY family_id)
