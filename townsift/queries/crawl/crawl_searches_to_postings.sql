-- needs: collect_all_page_cards, latest_detail_pages
SELECT jobs.*,
       CASE WHEN html IS NOT NULL THEN 'stored' WHEN attempts IS NOT NULL AND error IS NULL THEN 'fetched'
            ELSE 'failed' END AS detail_source,
       coalesce(html, body) AS detail_html
FROM (
    SELECT id AS job_id, title, company, location, url, count(DISTINCT search_id) OVER (PARTITION BY id) AS searches
    FROM collect_all_page_cards
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY search_id, start_offset, pos) = 1
) AS jobs
LEFT JOIN latest_detail_pages USING (job_id)
LEFT JOIN fetch_urls ON fetch_urls.url = 'https://jobs.example.com/posting/' || job_id
