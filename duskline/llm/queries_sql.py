"""Brute-force DuckDB reference implementations of queries in this subpackage."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[i : i + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM items WHERE size > 0)),
stretches AS (
    SELECT doc_no, first_word,
        list(word) OVER (PARTITION BY doc_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_no, unnest(words) AS word, generate_subscripts(words, 1) AS first_word FROM docs)),
phrases AS (
    SELECT doc_no, first_word, size, array_to_string(ahead[: size], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM stretches)),
hits AS (
    SELECT doc_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_no, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
        FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_no)
"""
