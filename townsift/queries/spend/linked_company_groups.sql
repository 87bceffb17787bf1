WITH RECURSIVE spokes AS (
    SELECT DISTINCT company_id AS one, min(company_id) OVER (PARTITION BY upper(address)) AS other
    FROM raw_addresses
    WHERE company_id IS NOT NULL AND address LIKE '%,%'
), edges AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
), reached(company_id, origin) AS (
    SELECT DISTINCT company_id, company_id FROM raw_addresses
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT one FROM edges WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN edges ON company_id = one WHERE origin < other
)
SELECT company_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY company_id
