"""DuckDB reference implementations of two corpus queries, for validating results on small tables."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

WORDS_AFTER_REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS content FROM words
),
judged AS (SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY content) AS copied FROM windows),
marked AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
