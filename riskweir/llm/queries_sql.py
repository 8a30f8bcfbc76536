"""Brute-force DuckDB versions of the SQL-expressible reports, over views named after the tables."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first_word, second_word) AS shingle
    FROM (
        SELECT doc_id, unnest(w[1:greatest(len(w) - 1, 1)]) AS first_word,
            unnest(w[2:]) AS second_word
        FROM words
    )
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON reached = a
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN sizes USING (doc_id)
"""

_PLAIN_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item, least(len(w), 10) AS n, unnest(
        [array_to_string(w[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(w) - 9, 1))]
    ) AS passage
    FROM items WHERE len(w) > 0
),
words AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ten
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM words)
),
passages AS (
    SELECT doc_id, place, array_to_string(ten[1:size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS size FROM ahead)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word
    FROM passages JOIN windows USING (passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN totals USING (doc_id)
"""
