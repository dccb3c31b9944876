"""Reference implementations of some of the corpus reports, in DuckDB SQL.

These queries favor clarity over scalability and assume that ``doc_id`` is unique.
"""

LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES_SQL = """
WITH pieces AS MATERIALIZED (
    SELECT doc_id, skipped, substr(digits, 2 * skipped + 1, 2 * (100 + 49)) AS digits
    FROM (SELECT doc_id, hex(text) AS digits, unnest(range(0, strlen(text), 100)) AS skipped
          FROM documents)
), strings AS (
    SELECT doc_id, skipped + step AS place, substr(digits, 2 * step + 1, 2 * 50) AS string
    FROM (SELECT *, unnest(range(least(strlen(digits) // 2, 100))) AS step FROM pieces)
), starts AS (
    SELECT doc_id, place, left(string, 2) AS byte,
           strlen(string) = 2 * 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(ifnull(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 2, 1)),
        lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL)
    JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, is_item,
           ifnull(regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 9, 1)),
        lambda place: words[place:place + 9])) AS stretch
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(list_transform(
        generate_series(1, len(words) - size + 1),
        lambda place: {{'place': place, 'stretch': words[place:place + size - 1]}}), max_depth := 2)
    FROM texts, (SELECT DISTINCT len(stretch) AS size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM stretches JOIN windows USING (stretch)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
