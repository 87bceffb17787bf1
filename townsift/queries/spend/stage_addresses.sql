-- needs: given_addresses as address_rows, stage_cities as city_names, tagged_rows
SELECT company_id, upper(address) AS address, amount AS total_spend, city FROM tagged_rows
