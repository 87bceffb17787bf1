-- needs: csv_fields, rejected_files
SELECT file_name, record_no,
       max(value) FILTER (field = 1) AS company_id,
       max(value) FILTER (field = 2) AS address,
       max(value) FILTER (field = 3) AS total_spend
FROM csv_fields ANTI JOIN rejected_files USING (file_name)
WHERE kind = 'addresses' AND record_no > 0
GROUP BY ALL
