-- needs: load_address_files as address_rows, stage_cities as city_names, name_matches
SELECT company_id, row_number() OVER history AS version, address,
       CASE WHEN address IS NOT NULL THEN coalesce(city, 'OTHER') END AS city,
       landed_at AS valid_from, lead(landed_at) OVER history AS valid_to
FROM (
    SELECT company_id, address, landed_at, row_number() OVER records AS place
    FROM address_rows JOIN landed_files USING (file_name)
    WHERE company_id IS NOT NULL
    WINDOW records AS (PARTITION BY company_id ORDER BY landed_at, file_name, record_no)
    QUALIFY place = 1 OR address IS DISTINCT FROM lag(address) OVER records
)
LEFT JOIN (SELECT address, max(city) AS city FROM name_matches GROUP BY address) USING (address)
WINDOW history AS (PARTITION BY company_id ORDER BY place)
