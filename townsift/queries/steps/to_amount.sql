-- needs: given_addresses as address_rows, amounts
SELECT company_id, total_spend, amount FROM address_rows LEFT JOIN amounts USING (total_spend)
