SELECT * FROM raw_addresses WHERE address IS NOT NULL
