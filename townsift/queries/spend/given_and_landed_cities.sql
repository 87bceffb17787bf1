-- The staged city list after the landed lists have been appended.
-- needs: load_city_files
SELECT regexp_replace(upper(replace(name, '*', '')), '^ +| +$', '', 'g') AS city
FROM (SELECT city AS name FROM raw_cities UNION ALL SELECT city FROM load_city_files)
WHERE name NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
