"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""


def _words(pattern: str) -> str:
    lowercase_expr = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_expr}, '{pattern}')"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
),
windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS names
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
    sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM docs WHERE len(words) > 0
    )
),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (SELECT doc_id, doc_id AS start FROM docs UNION SELECT other, start FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(start) AS component_id, component_id = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id
"""
