-- needs: stage_addresses
SELECT city, listed, coalesce(matched, 0) AS matched, coalesce(chosen, 0) AS chosen
FROM (SELECT city, count(*) AS listed FROM city_names GROUP BY city)
LEFT JOIN (
    SELECT name_matches.city, count(*) AS matched, count(*) FILTER (name_matches.city = tagged_rows.city) AS chosen
    FROM name_matches JOIN tagged_rows USING (address)
    GROUP BY 1
) USING (city)
