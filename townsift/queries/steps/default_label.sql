-- needs: greatest_match
SELECT coalesce(city, 'OTHER') AS city, count(*) AS n_records FROM greatest_match GROUP BY 1
