-- needs: given_and_landed_addresses as address_rows, stage_cities as city_names, tagged_rows
SELECT city, amount AS total_spend, count(*) AS addresses, sum(amount) AS sum FROM tagged_rows GROUP BY city, amount
