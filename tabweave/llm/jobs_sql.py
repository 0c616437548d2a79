"""Straightforward DuckDB reference queries that define the expected output of the deduplication and divergence jobs."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY normalised ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size, doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM texts
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(size - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON other = src
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(used, 0) AS used
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (used + 5) // sum(used + 5) OVER own AS share,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS lang_share
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.share - b.share)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE used > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
