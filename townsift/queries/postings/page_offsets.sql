-- needs: offer_counts, search_queries
SELECT page_id, start_offset, search_id, prefix || start_offset AS url
FROM (SELECT page_id, search_id, unnest(range(0, offers, 10)) AS start_offset FROM offer_counts)
LEFT JOIN search_queries USING (search_id)
