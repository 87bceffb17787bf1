-- needs: given_addresses as address_rows, stage_cities as city_names, name_matches
SELECT company_id, address, city
FROM address_rows LEFT JOIN (SELECT address, max(city) AS city FROM name_matches GROUP BY address) USING (address)
