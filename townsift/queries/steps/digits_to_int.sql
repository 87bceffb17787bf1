-- needs: stored_result_html as web_pages, html_elements
SELECT DISTINCT raw_text AS wording, TRY_CAST(regexp_replace(raw_text, '[^0-9]', '', 'g') AS BIGINT) AS offers
FROM html_elements
WHERE tag = 'span' AND list_contains(classes, 'results-context-header__job-count')
