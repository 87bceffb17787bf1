-- needs: given_addresses as address_rows, amounts
SELECT address_rows.*, CASE WHEN amounts.total_spend IS NULL THEN 'malformed' ELSE 'too_large' END AS reason
FROM address_rows LEFT JOIN amounts ON address_rows.total_spend = amounts.total_spend
WHERE address IS NOT NULL AND address_rows.total_spend IS NOT NULL AND amount IS NULL
