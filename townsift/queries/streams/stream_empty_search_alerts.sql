-- needs: offer_counts
SELECT page_id, search_id, fetched_at, CASE offers WHEN 0 THEN 'emptied' ELSE 'refilled' END AS alert,
       lag(offers) OVER (PARTITION BY search_id ORDER BY fetched_at, page_id) AS previous_offers, offers
FROM offer_counts
WHERE offers IS NOT NULL
QUALIFY (offers = 0) <> (previous_offers = 0)
