SELECT file_name, line_no::BIGINT AS line_no,
       regexp_replace(line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS value
FROM (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_name, string_split_regex(content, '\r\n|\r|\n') AS lines FROM landed_files WHERE kind = 'agents')
)
WHERE length(value) >= 60 AND value NOT LIKE '#%' AND NOT regexp_matches(lower(value), 'mobile|android|iphone|ipad')
