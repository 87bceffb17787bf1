-- needs: given_addresses as address_rows, staged_localities as city_names, tagged_rows
SELECT company_id, address, city AS locality FROM tagged_rows
