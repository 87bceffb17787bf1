-- The valid searches, with the site's codes for their filters and null for no filter.
-- needs: validate_searches
SELECT search_id, title, location, distance,
       CASE time_posted WHEN 'DAY' THEN 'r86400' WHEN 'WEEK' THEN 'r604800' WHEN 'MONTH' THEN 'r2592000' END AS recency,
       CASE remote_mode WHEN 'ONSITE' THEN '1' WHEN 'HYBRID' THEN '2' WHEN 'REMOTE' THEN '3' END AS work_mode
FROM validate_searches
WHERE valid
