"""DuckDB SQL reference queries for some of the jobs in ``jobs``."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (s) GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM words UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS n
    FROM benchmark
), windows AS (
    SELECT item, n,
           unnest([array_to_string(w[i + 1:i + n], ' ') FOR i IN range(len(w) - n + 1)]) AS s
    FROM items WHERE n > 0
), stretches AS (
    SELECT doc_id, n, unnest(range(len(w) - n + 1)) AS start,
           unnest([array_to_string(w[i + 1:i + n], ' ') FOR i IN range(len(w) - n + 1)]) AS s
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM stretches JOIN windows USING (n, s)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
