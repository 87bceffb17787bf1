-- needs: offer_counts, run_jobs
SELECT search_id, run_id, offers, len(range(0, offers, 10)) AS expected_pages,
       len([o FOR o IN range(0, offers, 10) IF NOT list_contains(offsets, o)]) AS missing_pages, len(ids) AS jobs
FROM (
    SELECT stored_pages.search_id, run_id,
           last(offers ORDER BY stored_pages.fetched_at, page_id) FILTER (start_offset IS NULL) AS offers,
           list_distinct(list(CASE WHEN html IS NOT NULL THEN start_offset END)) AS offsets
    FROM stored_pages LEFT JOIN offer_counts USING (page_id)
    GROUP BY ALL
)
JOIN run_jobs USING (search_id, run_id)
