-- needs: job_cards
SELECT make_timestamp(epoch_us(stored_pages.fetched_at))::DATE AS day, count(DISTINCT page_id) AS pages,
       count(*) - count(pos) AS pages_without_cards, count(pos) AS cards,
       cards - count(id) AS null_id, cards - count(title) AS null_title, cards - count(company) AS null_company,
       cards - count(location) AS null_location, cards - count(url) AS null_url
FROM stored_pages LEFT JOIN job_cards USING (page_id)
GROUP BY 1
