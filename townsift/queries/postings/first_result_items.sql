-- needs: stored_pages, stored_result_html as web_pages, html_results
SELECT page_id, pos, text FROM stored_pages JOIN html_results USING (doc) WHERE pos < 4
