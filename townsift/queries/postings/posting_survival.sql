-- needs: posting_catalog, job_cards, crawl_completeness
WITH complete AS (
    SELECT search_id, min(fetched_at) AS started
    FROM crawl_completeness JOIN search_pages USING (search_id, run_id)
    WHERE offers > 0 AND missing_pages = 0
    GROUP BY search_id, run_id
), jobs AS (
    SELECT coalesce(category, 'unlabelled') AS category,
           (make_timestamp(epoch_us(last_seen))::DATE - make_timestamp(epoch_us(first_seen))::DATE)::INTEGER AS days,
           EXISTS (FROM job_cards JOIN complete USING (search_id) WHERE id = job.job_id AND started > last_seen) AS gone
    FROM posting_catalog AS job LEFT JOIN job_labels USING (job_id)
), steps AS (
    SELECT category, days,
           (SELECT count(*) FROM jobs AS other WHERE other.category = own.category AND other.days >= own.days) AS at_risk,
           count(*) FILTER (gone) AS closed, count(*) FILTER (NOT gone) AS censored
    FROM jobs AS own
    GROUP BY category, days
)
SELECT *, list_reduce(list(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY days), lambda a, b: a * b) AS survival
FROM steps
