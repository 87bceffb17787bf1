SELECT company_id, upper(address) AS address FROM raw_addresses
