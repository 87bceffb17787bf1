-- needs: coded_searches
SELECT request_id, search_id, CASE WHEN saved.title IS NOT NULL THEN replace(concat(
    'https://jobs.example.com/', CASE WHEN start_offset IS NULL THEN 'search' ELSE 'more' END,
    '?keywords=', url_encode(CASE WHEN asked.title <> '' THEN asked.title ELSE saved.title END),
    '&location=', url_encode(CASE WHEN asked.location <> '' THEN asked.location ELSE saved.location END),
    '&distance=', coalesce(asked.distance, saved.distance),
    '&f_TPR=' || CASE time_posted WHEN 'DAY' THEN 'r86400' WHEN 'WEEK' THEN 'r604800' WHEN 'MONTH' THEN 'r2592000'
                 ELSE recency END,
    '&f_WT=' || CASE remote_mode WHEN 'ONSITE' THEN '1' WHEN 'HYBRID' THEN '2' WHEN 'REMOTE' THEN '3'
                ELSE work_mode END,
    '&position=1&pageNum=0&start=' || start_offset), '%20', '+') END AS url
FROM url_requests AS asked LEFT JOIN coded_searches AS saved USING (search_id)
