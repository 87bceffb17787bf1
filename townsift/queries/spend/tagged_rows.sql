-- The rows of address_rows that have an address, with their amount and their city from city_names.
-- needs: amounts, name_matches
SELECT address_rows.*, amount, coalesce(best.city, 'OTHER') AS city
FROM address_rows
LEFT JOIN amounts USING (total_spend)
LEFT JOIN (SELECT address, max(city) AS city FROM name_matches GROUP BY address) AS best USING (address)
WHERE address IS NOT NULL
