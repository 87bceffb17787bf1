SELECT search_id, time_posted,
       MAP {'ALL': '', 'DAY': 'r86400', 'WEEK': 'r604800', 'MONTH': 'r2592000'}[time_posted] AS code
FROM searches
