-- Each crawl run with its start and its distinct job ids.
-- needs: job_cards
SELECT stored_pages.search_id, run_id, min(stored_pages.fetched_at) AS started_at, list_distinct(list(id)) AS ids
FROM stored_pages LEFT JOIN job_cards USING (page_id)
GROUP BY ALL
