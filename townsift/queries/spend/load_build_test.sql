-- needs: given_and_landed_addresses as address_rows, given_and_landed_cities as city_names, tagged_rows
SELECT row_number() OVER (ORDER BY amount DESC NULLS FIRST, city) AS position, city, sum(amount) AS sum
FROM tagged_rows
GROUP BY city, amount
