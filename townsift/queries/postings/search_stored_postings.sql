-- needs: posting_catalog, posting_work_modes, validate_searches
WITH job_words AS (
    SELECT job_id, first_seen, trim(upper(split_part(location, ',', 1)), ' ') AS place,
           unnest(list_distinct(regexp_extract_all(lower(title), '[\pL0-9+#]+'))) AS word
    FROM posting_catalog
), search_words AS (
    SELECT search_id, time_posted, remote_mode, trim(upper(split_part(location, ',', 1)), ' ') AS place,
           unnest(list_distinct(regexp_extract_all(lower(title), '[\pL0-9+#]+'))) AS word
    FROM validate_searches
    WHERE valid
), weights AS (
    SELECT word, ln(1 + (SELECT count(*) FROM posting_catalog) / count(*)) AS weight FROM job_words GROUP BY word
), scored AS (
    SELECT search_id, job_id, first_seen, round(sum(weight), 6) AS score
    FROM search_words JOIN job_words USING (place, word) JOIN weights USING (word) JOIN posting_work_modes USING (job_id)
    WHERE place <> ''
      AND (time_posted = 'ALL' OR (SELECT epoch_us(max(fetched_at)) FROM search_pages) - epoch_us(first_seen)
           <= 1000000::BIGINT * CASE time_posted WHEN 'DAY' THEN 86400 WHEN 'WEEK' THEN 604800 ELSE 2592000 END)
      AND 0 < CASE remote_mode
          WHEN 'ONSITE' THEN onsite_searches WHEN 'HYBRID' THEN hybrid_searches WHEN 'REMOTE' THEN remote_searches ELSE 1
      END
    GROUP BY ALL
)
SELECT search_id, (row_number() OVER best)::INTEGER AS position, job_id, score
FROM scored
WINDOW best AS (PARTITION BY search_id ORDER BY score DESC, first_seen DESC, job_id)
QUALIFY position <= 10
