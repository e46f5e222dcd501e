-- Per document, the words that lie in a window of a benchmark item, those items, and the spans.
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS row_id, doc_id::VARCHAR AS id, text
    FROM documents
    UNION ALL
    SELECT 'item', 0, item_id::VARCHAR, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT
        kind, row_id, id,
        regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        -- Each word with what lies between it and the one before.
        regexp_extract_all(
            lowered, '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS strides
    FROM (
        SELECT
            *,
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                AS lowered
        FROM texts
    )
),
windows AS (
    SELECT DISTINCT id AS item_id, words[place : place + 9] AS wanted
    FROM split, generate_series(1, greatest(len(words) - 9, 1)) AS places(place)
    WHERE kind = 'item' AND len(words) > 0
),
placed AS (
    SELECT
        row_id, place, word,
        (sum(length(stride)) OVER in_text)::BIGINT AS stop,
        list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT
            row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
            unnest(strides) AS stride
        FROM split WHERE kind = 'document'
    )
    WINDOW in_text AS (PARTITION BY row_id ORDER BY place)
),
hits AS (
    SELECT
        head.row_id, item_id, head.place, tail.place AS last,
        head.stop - length(head.word) AS start, tail.stop
    FROM (
        SELECT *, ahead[1 : width] AS seen
        FROM placed, (SELECT DISTINCT len(wanted) AS width FROM windows)
    ) AS head
    JOIN windows ON seen = wanted
    JOIN placed AS tail ON tail.row_id = head.row_id AND tail.place = head.place + width - 1
),
reaching AS (
    SELECT *, max(last) OVER (
        PARTITION BY row_id ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM hits
),
passages AS (
    SELECT
        row_id, max(last) - min(place) + 1 AS n_hit, min(start) AS start, max(stop) AS stop,
        list(item_id) AS item_ids
    FROM (
        SELECT
            *,
            count_if(place > ifnull(reach, 0)) OVER (PARTITION BY row_id ORDER BY place) AS passage
        FROM reaching
    )
    GROUP BY row_id, passage
),
found AS (
    SELECT
        row_id, sum(n_hit) AS n_hit, list_sort(list_distinct(flatten(list(item_ids)))) AS item_ids,
        string_agg(start || ':' || stop, ',' ORDER BY start) AS spans
    FROM passages GROUP BY row_id
)
SELECT
    id::BIGINT AS doc_id,
    len(words) AS n_words,
    ifnull(n_hit, 0)::BIGINT AS n_hit,
    ifnull(len(item_ids), 0) AS n_items,
    sha256(ifnull(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated,
    ifnull(spans, '') AS spans
FROM split LEFT JOIN found USING (row_id)
WHERE kind = 'document'
