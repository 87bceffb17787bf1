-- needs: job_cards, validate_searches
SELECT id AS job_id,
       count(DISTINCT search_id) FILTER (remote_mode = 'ONSITE') AS onsite_searches,
       count(DISTINCT search_id) FILTER (remote_mode = 'HYBRID') AS hybrid_searches,
       count(DISTINCT search_id) FILTER (remote_mode = 'REMOTE') AS remote_searches,
       CASE count(DISTINCT remote_mode) WHEN 0 THEN 'UNKNOWN' WHEN 1 THEN min(remote_mode) ELSE 'MIXED' END AS work_mode
FROM job_cards
LEFT JOIN (SELECT search_id, remote_mode FROM validate_searches WHERE valid AND remote_mode <> 'ALL') USING (search_id)
WHERE id IS NOT NULL
GROUP BY id
