-- needs: search_queries, fetched_result_html as web_pages, html_cards
SELECT search_id, html_cards.* EXCLUDE (doc)
FROM search_queries JOIN fetch_urls USING (url) JOIN html_cards ON doc = md5(body)
