-- needs: given_addresses as address_rows, all_places as city_names, name_matches
SELECT address_rows.*, coalesce(place, 'OTHER') AS place
FROM address_rows LEFT JOIN (SELECT address, max(city) AS place FROM name_matches GROUP BY address) USING (address)
