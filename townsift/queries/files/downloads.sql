-- Each file of the manifest with its landed content, if any, and the answer to its URL.
-- needs: fetch_urls
SELECT file_name, landed.content AS landed, coalesce(attempts, 3) AS attempts,
       CASE WHEN attempts IS NULL THEN 'transport_error' ELSE error END AS error, coalesce(body, '') AS body
FROM (SELECT DISTINCT * FROM file_manifest)
LEFT JOIN fetch_urls USING (url)
LEFT JOIN landed_files AS landed USING (file_name)
