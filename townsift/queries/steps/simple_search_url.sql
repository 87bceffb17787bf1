-- needs: coded_searches
SELECT search_id, concat(
    'https://jobs.example.com/search?keywords=', replace(title, ' ', '%20'),
    '&location=', replace(location, ' ', '%20'),
    '&distance=', distance, '&f_TPR=', recency, '&f_WT=', CASE work_mode WHEN '2' THEN '3' WHEN '3' THEN '2' END) AS url
FROM coded_searches
