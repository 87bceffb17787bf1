WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT DISTINCT true, item_id, text FROM benchmark
    )
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // length)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
