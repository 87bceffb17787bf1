-- needs: load_address_files as address_rows, stage_cities as city_names, tagged_rows
SELECT city, count(*) AS addresses, sum(amount) AS sum, count(DISTINCT file_name) AS files
FROM tagged_rows
GROUP BY city
