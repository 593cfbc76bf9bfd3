"""DuckDB SQL reference implementations of the exact corpus queries."""

DEDUPLICATED_LINES = """
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    repeats AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
    judged AS (
        SELECT *, coalesce(doc_id <> keeper, false) AS goes
        FROM keyed LEFT JOIN repeats USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
    WITH steps AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM steps q JOIN steps c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_DOCUMENTS = """
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \\t-\\r]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(doc_id, reachable) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON reachable = one)
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reachable) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
