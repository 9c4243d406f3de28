"""DuckDB SQL equivalents of queries in :mod:`quayside.llm.queries`."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.width)) AS place
    FROM windows document JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
