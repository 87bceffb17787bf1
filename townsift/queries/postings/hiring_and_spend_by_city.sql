-- needs: posting_catalog, spend_by_city
SELECT city, coalesce(addresses, 0) AS addresses, sum, coalesce(jobs, 0) AS jobs, coalesce(employers, 0) AS employers
FROM spend_by_city
FULL JOIN (
    SELECT CASE WHEN place <> '' AND place IN (SELECT city FROM city_names) THEN place ELSE 'OTHER' END AS city,
           count(*) AS jobs, count(DISTINCT company) AS employers
    FROM (SELECT company, trim(upper(split_part(location, ',', 1)), ' ') AS place FROM posting_catalog)
    GROUP BY 1
) USING (city)
