-- Each job's most recent page of either layout that is not empty.
SELECT job_id, fetched_at, html
FROM (SELECT * FROM advert_pages UNION ALL BY NAME SELECT * FROM detail_pages)
WHERE html <> ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, advert_id DESC NULLS LAST) = 1
