-- Each job's most recent detail page that has any HTML.
SELECT job_id, arg_max(html, fetched_at) AS html FROM detail_pages WHERE detail_pages.html IS NOT NULL GROUP BY job_id
