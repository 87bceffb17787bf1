-- needs: latest_detail_pages as web_pages, html_elements
SELECT category, row_number() OVER (PARTITION BY category ORDER BY jobs DESC, requirement)::INT AS position,
       requirement, jobs
FROM (
    SELECT coalesce(category, 'unlabelled') AS category, lower(text) AS requirement, count(DISTINCT job_id) AS jobs
    FROM web_pages JOIN html_elements ON doc = md5(html) LEFT JOIN job_labels USING (job_id)
    WHERE tag = 'li' AND text <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
