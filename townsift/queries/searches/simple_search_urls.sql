SELECT search_id,
       'https://jobs.example.com/search?keywords=' || replace(title, ' ', '%20')
       || '&location=' || replace(location, ' ', '%20') || '&distance=' || coalesce(distance, 10)
       || '&f_TPR=' || CASE time_posted WHEN 'DAY' THEN 'r86400' WHEN 'WEEK' THEN 'r604800'
                       WHEN 'MONTH' THEN 'r2592000' ELSE '' END
       || '&f_WT=' || CASE remote_mode WHEN 'ON-SITE' THEN '1' WHEN 'REMOTE' THEN '2' WHEN 'HYBRID' THEN '3'
                      ELSE '' END AS url
FROM searches
