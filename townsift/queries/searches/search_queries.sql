-- The first-page URL of each valid search, and its paged URL without the offset.
-- needs: coded_searches
SELECT search_id, 'https://jobs.example.com/search?' || query AS url,
       'https://jobs.example.com/more?' || query || '&position=1&pageNum=0&start=' AS prefix
FROM (
    SELECT search_id, replace(concat(
        'keywords=', url_encode(title), '&location=', url_encode(location), '&distance=', distance,
        '&f_TPR=' || recency, '&f_WT=' || work_mode), '%20', '+') AS query
    FROM coded_searches
)
