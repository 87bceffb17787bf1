-- The raw address table after the landed files have been appended.
-- needs: load_address_files
SELECT * FROM raw_addresses
UNION ALL
SELECT company_id, address, total_spend FROM load_address_files
