-- needs: stage_addresses
WITH second_try AS (
    SELECT address, 'OTHER' AS city, max(city_names.city) AS found
    FROM (SELECT address, unnest(string_split_regex(address, '[,\r\n]')) AS piece FROM stage_addresses)
    JOIN city_names ON city_names.city = trim(piece, ' ' || chr(9)) AND city_names.city <> ''
    GROUP BY address
)
SELECT coalesce(found, city) AS city, count(*) AS addresses, count(*) FILTER (found <> 'OTHER') AS recovered,
       sum(total_spend) AS sum
FROM stage_addresses LEFT JOIN second_try USING (address, city)
GROUP BY 1
