-- needs: job_cards
WITH marked AS (
    SELECT *, row_number() OVER seen AS place,
           [title, company, location] IS DISTINCT FROM lag([title, company, location]) OVER seen AS starts
    FROM job_cards
    WHERE id IS NOT NULL AND title IS NOT NULL AND company IS NOT NULL AND location IS NOT NULL
    WINDOW seen AS (PARTITION BY id ORDER BY fetched_at, page_id, pos)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY place) AS version FROM marked
)
SELECT id AS job_id, version, title, company, location, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY id, version, title, company, location
