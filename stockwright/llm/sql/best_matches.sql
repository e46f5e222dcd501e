-- The ten documents with the highest whole-number BM25 score for each benchmark item.
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_id, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', 0, item_id, text FROM benchmark
),
occurrences AS (
    SELECT kind, row_id, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (
    SELECT row_id, id AS doc_id, term, count(*) AS tf
    FROM occurrences WHERE kind = 'document' GROUP BY ALL
),
lengths AS (SELECT row_id, sum(tf) AS n FROM postings GROUP BY row_id),
norms AS (
    SELECT row_id, 100 - 90 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
),
weights AS (
    SELECT
        term,
        floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
),
asked AS (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE kind = 'item'),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (row_id)
    GROUP BY item_id, row_id, doc_id
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
