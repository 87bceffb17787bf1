-- needs: csv_fields
SELECT file_name,
       CASE WHEN len(string_split(content, '"')) % 2 = 0 THEN 'unclosed_quote' ELSE 'wrong_field_count' END AS reason
FROM landed_files
WHERE kind IN ('addresses', 'cities')
  AND (reason = 'unclosed_quote' OR file_name IN (
      SELECT file_name FROM csv_fields WHERE record_no > 0
      GROUP BY file_name, kind, record_no
      HAVING max(field) <> CASE kind WHEN 'addresses' THEN 3 ELSE 1 END))
