"""DuckDB reference SQL that tests use to compute the expected result of a corpus query."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
tokens AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
windows AS (
    SELECT is_item, id, size, start, array_to_string(following[:size], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS following
        FROM tokens
    )
    JOIN sizes ON start + size <= n AND (NOT is_item OR size = least(n, 10))
),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item
),
found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""
