-- needs: job_cards
SELECT page_id, count(pos) AS cards, count(DISTINCT id) AS jobs
FROM stored_pages LEFT JOIN job_cards USING (page_id)
GROUP BY page_id
