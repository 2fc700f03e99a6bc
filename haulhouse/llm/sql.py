"""DuckDB reference SQL that defines the expected results of the corpus queries."""


def _words(text: str, pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    return f"split AS (SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '{pattern}') AS words FROM documents)"


_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_POSITIONS = "placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)"

LICENSE_NAME_MENTIONS = rf"""
WITH {_words(_LOWER_CASED, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")}, {_WORD_POSITIONS},
mentions AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license'
                THEN 'gpl' END AS name
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY name NOTNULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES = f"""
WITH {_words("text")}, {_WORD_POSITIONS},
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed),
judged AS (SELECT *, len(words) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY words) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_words(_LOWER_CASED)}, {_WORD_POSITIONS},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY len(shingle) = 5 OR place = 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
           GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original ISNULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM linked
"""
