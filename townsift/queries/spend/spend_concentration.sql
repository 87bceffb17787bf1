-- needs: given_addresses as address_rows, amounts
SELECT company_id, row_number() OVER ranking AS position, spend, sum(spend) OVER ranking AS running_spend,
       running_spend::DOUBLE / (sum(spend) OVER ())::DOUBLE AS running_share
FROM (
    SELECT company_id, sum(amount) AS spend
    FROM address_rows JOIN amounts USING (total_spend)
    WHERE address IS NOT NULL AND company_id IS NOT NULL
    GROUP BY company_id
    HAVING spend > 0
)
WINDOW ranking AS (ORDER BY spend DESC, company_id)
