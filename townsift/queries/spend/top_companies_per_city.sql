-- needs: stage_addresses
SELECT city, row_number() OVER (PARTITION BY city ORDER BY sum(total_spend) DESC, company_id)::INT AS position,
       company_id, sum(total_spend) AS spend
FROM stage_addresses
WHERE company_id IS NOT NULL AND total_spend IS NOT NULL
GROUP BY city, company_id
QUALIFY position <= 10
