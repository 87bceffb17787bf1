-- needs: spend_mart
SELECT 'stage_addresses' AS model, 'company_id' AS column_name, * FROM stage_addresses WHERE company_id IS NULL
UNION ALL SELECT 'stage_addresses', 'address', * FROM stage_addresses WHERE address IS NULL
UNION ALL SELECT 'stage_addresses', 'total_spend', * FROM stage_addresses WHERE total_spend IS NULL
UNION ALL SELECT 'spend_mart', 'city', NULL, NULL, NULL, city FROM spend_mart WHERE city IS NULL
UNION ALL SELECT 'spend_mart', 'sum', NULL, NULL, NULL, city FROM spend_mart WHERE sum IS NULL
