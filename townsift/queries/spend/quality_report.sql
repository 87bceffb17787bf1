-- needs: spend_mart, unique_violations
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stage_addresses', 'company_id', 'unique', (SELECT count(*) FROM unique_violations)),
    ('stage_addresses', 'company_id', 'not_null', (SELECT count(*) FROM stage_addresses WHERE company_id IS NULL)),
    ('stage_addresses', 'address', 'not_null', (SELECT count(*) FROM stage_addresses WHERE address IS NULL)),
    ('stage_addresses', 'total_spend', 'not_null', (SELECT count(*) FROM stage_addresses WHERE total_spend IS NULL)),
    ('spend_mart', 'city', 'not_null', (SELECT count(*) FROM spend_mart WHERE city IS NULL)),
    ('spend_mart', 'sum', 'not_null', (SELECT count(*) FROM spend_mart WHERE sum IS NULL))
) AS checks(model, column_name, check_name, failures)
