-- The yearly pay of each job whose latest page states it clearly.
-- needs: extract_detail_fields
WITH wordings AS (
    SELECT doc, lower(arg_min(text, place)) AS wording
    FROM html_elements
    WHERE tag = 'span' AND list_contains(classes, 'pay')
    GROUP BY doc
), parts AS (
    SELECT job_id, seniority,
           [rtrim(replace(amount, ',', ''), 'k')::DOUBLE * if(amount LIKE '%k', 1000, 1)
            FOR amount IN regexp_extract_all(wording, '[0-9]+(,[0-9]+)*(\.[0-9]+(,[0-9]+)*)?k?')] AS amounts,
           list_distinct(regexp_extract_all(wording, '[£€$]')) AS signs,
           list_distinct([MAP {'hour': 2080, 'day': 260, 'week': 52, 'month': 12, 'year': 1}[word]
                          FOR word IN regexp_extract_all(wording, '\pL+')]) AS factors
    FROM extract_detail_fields JOIN web_pages USING (job_id) JOIN wordings ON doc = md5(html)
)
SELECT job_id, seniority, signs[1] AS currency, list_avg(amounts) * factors[1] AS pay
FROM parts
WHERE len(amounts) IN (1, 2) AND len(signs) = 1 AND len(factors) = 1
