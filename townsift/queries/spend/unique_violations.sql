SELECT company_id, count(*) AS n_records
FROM raw_addresses
WHERE address IS NOT NULL AND company_id IS NOT NULL
GROUP BY company_id
HAVING n_records > 1
