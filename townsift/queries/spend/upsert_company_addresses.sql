-- needs: load_address_files
(
    SELECT company_id, address, total_spend, file_name,
           CASE WHEN company_id IN (SELECT company_id FROM raw_addresses) THEN 'updated' ELSE 'inserted' END AS action
    FROM load_address_files JOIN landed_files USING (file_name)
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY landed_at DESC, file_name DESC, record_no DESC) = 1
) UNION ALL (
    SELECT company_id, address, total_spend, NULL, 'kept'
    FROM raw_addresses ANTI JOIN load_address_files USING (company_id)
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY address DESC NULLS LAST, total_spend DESC NULLS LAST) = 1
)
