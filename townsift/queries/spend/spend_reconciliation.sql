-- needs: spend_mart
SELECT stage, count(present) AS row_count, count(present) - count(amount) AS null_amounts,
       coalesce(sum(amount), 0)::DECIMAL(38, 6) AS total
FROM (VALUES ('raw'), ('no_address'), ('staged'), ('tagged'), ('other'), ('mart')) AS stages(stage)
LEFT JOIN (
    SELECT 'raw' AS stage, true AS present, amount FROM raw_addresses LEFT JOIN amounts USING (total_spend)
    UNION ALL
    SELECT 'no_address', true, amount FROM raw_addresses LEFT JOIN amounts USING (total_spend) WHERE address IS NULL
    UNION ALL SELECT 'staged', true, total_spend FROM stage_addresses
    UNION ALL SELECT CASE city WHEN 'OTHER' THEN 'other' ELSE 'tagged' END, true, total_spend FROM stage_addresses
    UNION ALL SELECT 'mart', true, sum FROM spend_mart
) USING (stage)
GROUP BY stage
