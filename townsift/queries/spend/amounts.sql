-- Each distinct spend text that has the form of a number, and its value if that fits the type.
SELECT DISTINCT total_spend,
       TRY_CAST(regexp_replace(total_spend, '[\t-\r ]', '', 'g') AS DECIMAL(28, 6)) AS amount
FROM (SELECT total_spend FROM address_rows)
WHERE regexp_full_match(total_spend, '[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*')
