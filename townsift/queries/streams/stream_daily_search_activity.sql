-- needs: job_cards
SELECT search_id, make_timestamp(epoch_us(fetched_at))::DATE AS day, count(DISTINCT page_id) AS pages,
       count(pos) AS cards, count(DISTINCT id) AS jobs
FROM stored_pages LEFT JOIN job_cards USING (page_id, search_id, fetched_at)
GROUP BY ALL
