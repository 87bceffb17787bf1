-- The lines of untagged addresses that could be a city but are not listed.
-- needs: stage_addresses
SELECT candidate, count(*) AS addresses, sum(total_spend) AS sum
FROM (
    SELECT total_spend, unnest(list_distinct([
        trim(split_part(line, ',', 1), ' ' || chr(9)) FOR line IN string_split(address, chr(10))[2:] IF line LIKE '%,%'
    ])) AS candidate
    FROM stage_addresses
    WHERE city = 'OTHER'
)
WHERE regexp_full_match(candidate, '[^0-9]+') AND candidate NOT IN (SELECT city FROM city_names)
GROUP BY candidate
