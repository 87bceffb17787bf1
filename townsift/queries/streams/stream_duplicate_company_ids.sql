-- needs: load_address_files
SELECT company_id, count(*) - count(landed_at) AS stored_records, count(landed_at) AS file_records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (
    SELECT company_id, address, landed_at FROM load_address_files JOIN landed_files USING (file_name)
    UNION ALL
    SELECT company_id, address, NULL FROM raw_addresses
)
WHERE company_id IS NOT NULL AND address IS NOT NULL
GROUP BY company_id
HAVING file_records > 0 AND count(*) > 1
