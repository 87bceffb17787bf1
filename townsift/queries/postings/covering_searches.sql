-- needs: job_cards
WITH RECURSIVE found AS (
    SELECT DISTINCT search_id, id FROM job_cards WHERE id IS NOT NULL
), steps(step, search_id, new_jobs, covered) AS (
    SELECT 0, NULL::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT step + 1, best.search_id, len(best.ids), covered || best.ids
    FROM steps, (
        SELECT search_id, list(id) AS ids
        FROM found
        WHERE id NOT IN (SELECT unnest(covered) FROM steps)
        GROUP BY search_id
        ORDER BY count(*) DESC, search_id
        LIMIT 1
    ) AS best
    WHERE step < 20
)
SELECT step, search_id, new_jobs, len(covered) AS covered_jobs,
       len(covered) / (SELECT count(DISTINCT id) FROM found) AS covered_share
FROM steps
WHERE step > 0
