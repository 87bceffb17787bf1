-- The advertised count of each page in web_pages that has the element for it.
-- needs: html_elements
SELECT doc, TRY_CAST(regexp_replace(arg_min(text, place), '[^0-9]', '', 'g') AS BIGINT) AS offers
FROM html_elements
WHERE tag = 'span' AND list_contains(classes, 'results-context-header__job-count')
GROUP BY doc
