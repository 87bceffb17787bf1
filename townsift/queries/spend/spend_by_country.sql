-- needs: spend_by_city, load_city_files
WITH lines AS (
    SELECT *, city IN ('England', 'Scotland', 'Wales', 'Northern Ireland') AS heading FROM load_city_files
), countries AS (
    SELECT regexp_replace(upper(replace(names.city, '*', '')), '^ +| +$', '', 'g') AS city,
           CASE count(DISTINCT headings.city) WHEN 1 THEN min(headings.city) ELSE 'AMBIGUOUS' END AS country
    FROM (SELECT * FROM lines WHERE NOT heading) AS names
    ASOF JOIN (SELECT * FROM lines WHERE heading) AS headings
        ON names.file_name = headings.file_name AND names.record_no > headings.record_no
    GROUP BY 1
), placed AS (
    SELECT coalesce(country, 'UNKNOWN') AS country, spend_by_city.* FROM spend_by_city LEFT JOIN countries USING (city)
)
SELECT 'city' AS level, * FROM placed
UNION ALL SELECT 'country', country, NULL, sum(addresses)::BIGINT, sum(sum) FROM placed GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, coalesce(sum(addresses), 0)::BIGINT, sum(sum) FROM placed
