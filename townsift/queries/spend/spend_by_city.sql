-- needs: stage_addresses
SELECT city, count(*) AS addresses, sum(total_spend) AS sum FROM stage_addresses GROUP BY city
