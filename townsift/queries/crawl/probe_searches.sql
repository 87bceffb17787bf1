-- needs: search_queries, fetched_result_html as web_pages, html_offers
SELECT search_id, url,
       CASE WHEN url IS NULL THEN 'invalid' WHEN failure IS NOT NULL THEN 'failed' WHEN number > 0 THEN 'found'
            WHEN number = 0 THEN 'empty' ELSE 'unreadable' END AS outcome,
       CASE WHEN url IS NULL THEN 0 ELSE coalesce(attempts, 3) END AS attempts,
       failure AS error,
       CASE WHEN failure IS NULL THEN number END AS offers
FROM searches
LEFT JOIN (
    SELECT search_id, url, attempts, CASE WHEN attempts IS NULL THEN 'transport_error' ELSE error END AS failure,
           CASE WHEN doc IS NULL THEN 0 ELSE offers END AS number
    FROM search_queries LEFT JOIN fetch_urls USING (url) LEFT JOIN html_offers ON doc = md5(body)
) USING (search_id)
