-- needs: probe_searches
SELECT search_id, title, location, distance, coalesce(recency, '') AS time_posted,
       coalesce(work_mode, '') AS remote_mode, url,
       concat('title="', title, '", location="', location, '", distance=', distance, ', time posted=', recency,
              ', remote mode=', work_mode, '. URL: ', url) AS description
FROM probe_searches JOIN coded_searches USING (search_id)
WHERE outcome = 'empty'
