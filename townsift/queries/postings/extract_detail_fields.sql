-- needs: latest_job_pages as web_pages, html_elements
WITH parts AS (
    SELECT doc, tag, place, beyond, text
    FROM html_elements
    WHERE tag = 'h2' OR tag = 'div' AND list_contains(classes, 'description')
    QUALIFY place = min(place) OVER (PARTITION BY doc, tag)
), wordings AS (
    SELECT doc, place, [lower(word) FOR word IN regexp_extract_all(text, '\pL+|[0-9]+')] AS words
    FROM (
        SELECT doc, 0 AS place, text FROM parts WHERE tag = 'h2'
        UNION ALL
        SELECT doc, item.place, item.text
        FROM parts JOIN html_elements AS item USING (doc)
        WHERE parts.tag = 'div' AND item.tag IN ('p', 'li') AND item.place BETWEEN parts.place AND parts.beyond - 1
    )
), starts AS (
    -- Every word that follows no denial, with the words from there on. The title has place 0.
    SELECT doc, place, [place, start] AS position, words[start:start + 4] AS term,
           [regexp_full_match(word, '[0-9]{1,2}') FOR word IN term] AS number,
           CASE WHEN number[2] THEN 3 WHEN term[2] = 'to' AND number[3] THEN 4 ELSE 2 END AS unit
    FROM (SELECT *, generate_subscripts(words, 1) AS start, ['', ''] || words AS padded FROM wordings)
    WHERE padded[start + 1] NOT IN ('no', 'not') AND padded[start:start + 1] <> ['not', 'a']
), levels AS (
    SELECT doc, arg_min(term[1], position) AS seniority
    FROM starts
    WHERE term[1] IN ('trainee', 'junior', 'senior', 'lead', 'principal')
        AND (place = 0 OR term[2] IN ('role', 'level'))
    GROUP BY doc
), terms AS (
    SELECT doc,
           arg_min(if(term[1] = 'fixed', 'fixed term', term[1]), position) FILTER (term[:2] = ['fixed', 'term']
               OR term[1] IN ('permanent', 'temporary', 'freelance', 'internship')) AS contract_type,
           arg_min(term[1] || ' time', position) FILTER (term[1] IN ('full', 'part') AND term[2] = 'time') AS hours,
           arg_min(term[1], position) FILTER (number[1] AND term[unit] IN ('year', 'years')
               AND term[unit + 1] IN ('experience', 'in', 'of'))::INT AS min_years,
           arg_min(term[1], position) FILTER (number[1] AND term[2:3] = ['month', 'contract'])::INT AS contract_months
    FROM starts
    WHERE place > 0
    GROUP BY doc
)
SELECT job_id, fetched_at, heading.text AS title, body.text AS description, seniority, terms.* EXCLUDE (doc)
FROM web_pages
LEFT JOIN (FROM parts WHERE tag = 'h2') AS heading ON heading.doc = md5(html)
LEFT JOIN (FROM parts WHERE tag = 'div') AS body ON body.doc = md5(html)
LEFT JOIN levels ON levels.doc = md5(html)
LEFT JOIN terms ON terms.doc = md5(html)
