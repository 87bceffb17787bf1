-- needs: downloads
SELECT file_name,
       CASE WHEN landed IS NOT NULL THEN 'skipped' WHEN error IS NULL THEN 'downloaded' ELSE 'failed' END AS outcome,
       CASE WHEN landed IS NULL THEN attempts ELSE 0 END AS attempts,
       CASE WHEN landed IS NULL THEN error END AS error,
       CASE outcome WHEN 'downloaded' THEN body ELSE landed END AS content
FROM downloads
