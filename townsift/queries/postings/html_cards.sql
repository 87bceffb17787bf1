-- The job cards of each page in web_pages.
-- needs: html_results
WITH parts AS (
    SELECT doc, place, tag || '.' || unnest(classes) AS selector, text, token FROM html_elements
), cards AS (
    SELECT item.doc, pos,
           arg_min(token, parts.place) FILTER (selector = 'div.base-card') AS card,
           arg_min(parts.text, parts.place) FILTER (selector = 'h3.base-search-card__title') AS title,
           arg_min(parts.text, parts.place) FILTER (selector = 'h4.base-search-card__subtitle') AS company,
           arg_min(parts.text, parts.place) FILTER (selector = 'span.job-search-card__location') AS location,
           arg_min(token, parts.place) FILTER (selector = 'a.base-card__full-link') AS link
    FROM html_results AS item
    LEFT JOIN parts ON parts.doc = item.doc AND parts.place > item.place AND parts.place < item.beyond
    GROUP BY ALL
)
SELECT doc, pos, string_split(regexp_extract(card, '(?i)\sdata-entity-urn=["'']([^"'']*)', 1), ':')[4] AS id,
       title, company, location,
       replace(regexp_extract_all(link, '(?i)\shref=["'']([^"'']*)', 1)[1], '&amp;', '&') AS url
FROM cards
