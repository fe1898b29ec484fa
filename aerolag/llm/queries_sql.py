"""DuckDB reference SQL that the tests use to compute expected results for some of the queries."""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per weight if exactly the sources that fill up sooner than this one were full.
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER sooner, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER sooner, 0)) AS level
    FROM sources
    WINDOW sooner AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

CONTAMINATED_PAIRS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM worded
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT held.id AS doc_id, items.id AS item_id, size::INTEGER AS item_shingles, count(*)::INTEGER AS shared_shingles,
    count(*) / size AS containment
FROM shingles AS held JOIN items USING (shingle) WHERE NOT is_item
GROUP BY held.id, items.id, size HAVING 5 * count(*) >= 4 * size
"""
