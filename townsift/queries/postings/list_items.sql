-- needs: raw_page_html as web_pages, html_elements
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS pos, text
FROM pages JOIN html_elements ON doc = md5(html)
WHERE tag = 'li'
