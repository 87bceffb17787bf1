-- needs: stage_addresses
SELECT row_number() OVER (ORDER BY total_spend DESC NULLS FIRST, city) AS position, city, sum(total_spend) AS sum
FROM stage_addresses
GROUP BY city, total_spend
