-- needs: csv_fields, rejected_files
SELECT file_name, record_no, value AS city
FROM csv_fields ANTI JOIN rejected_files USING (file_name)
WHERE kind = 'cities'
