-- needs: probe_searches, html_cards
SELECT search_id, start_offset, html_cards.* EXCLUDE (doc)
FROM (
    SELECT search_id, prefix, unnest(range(0, offers, 10)) AS start_offset
    FROM probe_searches JOIN search_queries USING (search_id)
    WHERE outcome = 'found'
)
JOIN fetch_urls ON fetch_urls.url = prefix || start_offset
JOIN html_cards ON doc = md5(body)
