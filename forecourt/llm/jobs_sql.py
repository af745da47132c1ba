"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(doc_id, 9223372036854775807) AS place,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, place, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM docs
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc ORDER BY number ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), copies AS (
    SELECT *, passage IS NOT NULL AND min(place) OVER (PARTITION BY passage) < place AS copied FROM windows
), covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc ORDER BY number ROWS 12 PRECEDING) AS removed FROM copies
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY number) AS opens FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT removed), '')) AS kept_sha256,
       count(*) FILTER (opens) AS n_repeats
FROM docs LEFT JOIN edges USING (doc)
GROUP BY doc, doc_id
"""
