-- The locality list, cleaned like the city list.
SELECT regexp_replace(upper(replace(locality, '*', '')), '^ +| +$', '', 'g') AS city
FROM raw_localities
WHERE locality NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
