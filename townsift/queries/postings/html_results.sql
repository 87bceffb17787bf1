-- The items of the first results list of each page in web_pages.
-- needs: html_elements
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY place) - 1)::INT AS pos, place, beyond, text
FROM html_elements
JOIN (
    SELECT doc, min(place) AS list_start, arg_min(beyond, place) AS list_end
    FROM html_elements
    WHERE tag = 'ul' AND list_contains(classes, 'jobs-search__results-list')
    GROUP BY doc
) USING (doc)
WHERE tag = 'li' AND place > list_start AND place < list_end
