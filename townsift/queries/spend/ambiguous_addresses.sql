-- needs: given_addresses as address_rows, stage_cities as city_names, name_matches
SELECT address, count(*)::INT AS matches, string_agg(city, '|' ORDER BY city) AS candidates, max(city) AS city,
       n_records
FROM name_matches JOIN (SELECT address, count(*) AS n_records FROM address_rows GROUP BY address) USING (address)
GROUP BY address, n_records
HAVING matches > 1
