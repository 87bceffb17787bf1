-- needs: stored_result_html as web_pages, html_elements
SELECT DISTINCT regexp_extract_all(token, '(?i)\sdata-entity-urn=["'']([^"'']*)', 1)[1] AS urn,
       string_split(urn, ':')[4] AS id
FROM html_elements
WHERE tag = 'div' AND list_contains(classes, 'base-card')
