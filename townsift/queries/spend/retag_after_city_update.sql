-- needs: stage_addresses, given_and_landed_cities
SELECT city AS old_city, new_city, count(*) AS addresses, sum(amount) AS sum
FROM tagged_rows
JOIN (
    SELECT address, max(city) AS new_city
    FROM (SELECT DISTINCT address FROM raw_addresses)
    JOIN (SELECT DISTINCT city FROM given_and_landed_cities) ON address LIKE '%' || chr(10) || city || ',%' ESCAPE '\'
    GROUP BY address
) USING (address)
WHERE city <> new_city
GROUP BY ALL
