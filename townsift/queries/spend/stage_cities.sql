SELECT regexp_replace(upper(replace(city, '*', '')), '^ +| +$', '', 'g') AS city
FROM raw_cities
WHERE raw_cities.city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
