SELECT * EXCLUDE (errors), errors = '' AS valid, errors
FROM (
    SELECT search_id,
           regexp_replace(title, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS title,
           regexp_replace(location, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS location,
           coalesce(distance, 10) AS distance,
           coalesce(time_posted, 'ALL') AS time_posted,
           coalesce(remote_mode, 'ALL') AS remote_mode,
           concat_ws(',',
               CASE WHEN coalesce(searches.title, '') = '' THEN 'title' END,
               CASE WHEN coalesce(searches.location, '') = '' THEN 'location' END,
               CASE WHEN searches.distance NOT BETWEEN 0 AND 100 THEN 'distance' END,
               CASE WHEN searches.time_posted NOT IN ('ALL', 'DAY', 'WEEK', 'MONTH') THEN 'time_posted' END,
               CASE WHEN searches.remote_mode NOT IN ('ALL', 'ONSITE', 'HYBRID', 'REMOTE') THEN 'remote_mode' END,
               CASE WHEN len(extra_fields) > 0 THEN 'extra_fields' END) AS errors
    FROM searches
)
