SELECT file_name, kind, landed_at,
       first(file_name) OVER (PARTITION BY kind, content ORDER BY landed_at, file_name) AS original
FROM landed_files
WHERE content <> ''
QUALIFY file_name <> original
