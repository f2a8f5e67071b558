"""Reference DuckDB SQL that the tests use to verify the results of the corpus queries."""

SHARED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

REPEATED_WORD_RUNS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, position, is_whole AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM runs
), judged AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING)
               AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EARLIER_BYTE_STRINGS = """
WITH split AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS position FROM split
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), starts AS (
    SELECT doc_id, byte, position,
           length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS seen
    FROM strings
), judged AS (
    SELECT *,
           bool_or(seen) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed
    FROM starts
), spans AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS opens
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""
