-- needs: job_cards
SELECT DISTINCT page_id, id AS job_id, detail.fetched_at AS detail_at, card.fetched_at AS seen_at
FROM job_cards AS card
LEFT JOIN (SELECT job_id, fetched_at FROM detail_pages WHERE html IS NOT NULL) AS detail
    ON detail.job_id = id AND epoch_us(detail.fetched_at) - epoch_us(card.fetched_at) BETWEEN 0 AND 86400000000
WHERE id IS NOT NULL
