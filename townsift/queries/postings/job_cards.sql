-- needs: stored_pages, stored_result_html as web_pages, html_cards
SELECT page_id, pos, search_id, fetched_at, id, title, company, location, url
FROM stored_pages JOIN html_cards USING (doc)
