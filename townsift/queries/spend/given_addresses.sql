-- The raw address table as it is.
SELECT * FROM raw_addresses
