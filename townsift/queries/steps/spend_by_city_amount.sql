-- needs: stage_addresses
SELECT city, total_spend, count(*) AS addresses, sum(total_spend) AS sum FROM stage_addresses GROUP BY ALL
