-- Every field of every landed CSV file. Separators outside quotes are counted to place it.
WITH split AS (
    SELECT file_name, kind, regexp_extract_all(content, '(?s)"(?:[^"]|"")*"|\r\n|[^",\r\n]+|.') AS tokens
    FROM landed_files
    WHERE kind IN ('addresses', 'cities')
), tokens AS (
    SELECT file_name, kind, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM split
), marked AS (
    SELECT *, token IN (chr(10), chr(13) || chr(10)) AS ends_record FROM tokens
), in_records AS (
    SELECT *, sum(ends_record::INT) OVER (PARTITION BY file_name ORDER BY place) - ends_record::INT + 1 AS line
    FROM marked
), in_fields AS (
    SELECT *, sum((token = ',')::INT) OVER (PARTITION BY file_name, line ORDER BY place) + 1 AS field
    FROM in_records
)
SELECT file_name, kind, (line - (kind = 'addresses')::INT)::BIGINT AS record_no, field,
       string_agg(CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"') ELSE token END, '' ORDER BY place)
           FILTER (token <> ',' AND NOT ends_record) AS value
FROM in_fields
GROUP BY ALL
