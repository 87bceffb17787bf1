-- needs: stored_pages, stored_result_html as web_pages, html_offers
SELECT page_id, search_id, fetched_at, CASE WHEN html_offers.doc IS NULL THEN 0 ELSE offers END AS offers
FROM stored_pages LEFT JOIN html_offers ON stored_pages.doc = html_offers.doc
WHERE start_offset IS NULL
