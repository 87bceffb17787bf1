-- needs: downloads
SELECT file_name,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN landed IS NULL THEN 'new'
            WHEN landed = body THEN 'unchanged' ELSE 'replaced' END AS outcome,
       error,
       CASE WHEN error IS NULL THEN body ELSE landed END AS content
FROM downloads
