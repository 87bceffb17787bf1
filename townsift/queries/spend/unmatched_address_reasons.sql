-- needs: stage_addresses
WITH patterns AS (SELECT DISTINCT '%' || chr(10) || city || ',%' AS pattern FROM city_names)
SELECT CASE
           WHEN regexp_full_match(address, '[ \t\r\n]*') THEN 'blank'
           WHEN EXISTS (FROM patterns WHERE address LIKE pattern ESCAPE '\') THEN 'letter_case'
           WHEN EXISTS (FROM patterns WHERE chr(10) || address LIKE pattern ESCAPE '\') THEN 'first_line'
           WHEN EXISTS (FROM patterns WHERE chr(10) || address || ',' LIKE pattern ESCAPE '\') THEN 'no_comma'
           ELSE 'no_match'
       END AS reason,
       count(*) AS addresses, sum(total_spend) AS sum
FROM stage_addresses
WHERE city = 'OTHER'
GROUP BY 1
