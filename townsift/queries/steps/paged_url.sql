-- needs: search_queries
SELECT DISTINCT search_id, start_offset, prefix || start_offset AS url
FROM url_requests JOIN search_queries USING (search_id)
WHERE start_offset IS NOT NULL
