-- Every pair of a distinct address of address_rows and a name of city_names that matches it.
SELECT address, city
FROM (SELECT DISTINCT address FROM address_rows)
JOIN (SELECT DISTINCT city FROM city_names) ON address LIKE '%' || chr(10) || city || ',%' ESCAPE '\'
