-- needs: run_jobs
SELECT search_id, run_id, started_at, len(ids) AS jobs,
       len(ids) - len(list_intersect(ids, earlier)) AS added,
       len(earlier) - len(list_intersect(ids, earlier)) AS removed
FROM (SELECT *, lag(ids, 1, []) OVER (PARTITION BY search_id ORDER BY started_at, run_id) AS earlier FROM run_jobs)
