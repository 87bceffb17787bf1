-- needs: posting_catalog
WITH titled AS (
    SELECT title, date_trunc('week', make_timestamp(epoch_us(first_seen)))::DATE AS week
    FROM posting_catalog
    WHERE title IS NOT NULL
)
SELECT week, word, count(*) AS jobs, count(*) / total AS share
FROM (SELECT week, unnest(list_distinct(regexp_extract_all(lower(title), '[\pL0-9+#]+'))) AS word FROM titled)
JOIN (SELECT week, count(*) AS total FROM titled GROUP BY week) USING (week)
GROUP BY week, word, total
