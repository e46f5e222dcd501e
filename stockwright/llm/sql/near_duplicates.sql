-- The groups of documents that share 80% of their four-word shingles, for distinct ids.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS count, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
),
held AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text, lead(word, 3) OVER in_text
    ) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(count - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM held GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM (
        SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
        FROM held AS one JOIN held AS other USING (shingle) GROUP BY ALL
    ) AS pairs
    JOIN sizes AS one USING (doc_id)
    JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * shared >= 80 * (one.size + other.size - shared)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT
    doc_id, ifnull(size, 0) AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
