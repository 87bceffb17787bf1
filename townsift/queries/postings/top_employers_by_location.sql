-- needs: posting_catalog
SELECT location, row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, company)::INT AS position, company,
       count(*) AS jobs, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM posting_catalog
WHERE company <> '' AND location <> ''
GROUP BY location, company
QUALIFY position <= 5
