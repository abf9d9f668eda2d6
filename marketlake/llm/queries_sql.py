"""Reference implementations of the queries expressible in plain DuckDB SQL. Not designed to scale."""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM trimmed WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
), judged AS (
    SELECT *, content IN (SELECT content FROM boilerplate) AS is_cut FROM trimmed
)
SELECT doc_id,
    CASE WHEN count(number) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE NOT is_cut), '') END AS text,
    count(*) FILTER (WHERE is_cut) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_FINITE_VECTORS = """
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM ({_FINITE_VECTORS})
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

NEAREST_NEIGHBOURS = f"""
WITH quantized AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(64 * x)) AS vector FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""
