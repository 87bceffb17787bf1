-- needs: search_queries
SELECT search_id, url, prefix || '0' AS paged_url FROM search_queries
