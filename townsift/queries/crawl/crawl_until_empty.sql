-- needs: search_queries, fetched_result_html as web_pages, html_cards
WITH RECURSIVE visited(search_id, prefix, start_offset) AS (
    SELECT search_id, prefix, 0::BIGINT FROM search_queries
    UNION ALL
    SELECT search_id, prefix, start_offset + 10
    FROM visited JOIN fetch_urls ON url = prefix || start_offset
    WHERE md5(body) IN (SELECT doc FROM html_cards)
)
SELECT search_id, max(start_offset) AS stop_offset,
       CASE WHEN bool_or(attempts IS NULL OR error IS NOT NULL) THEN 'failed' ELSE 'no_cards' END AS stop_reason,
       count(doc) AS cards, count(DISTINCT id) AS jobs
FROM visited
LEFT JOIN fetch_urls ON fetch_urls.url = prefix || start_offset
LEFT JOIN html_cards ON doc = md5(body)
GROUP BY search_id
