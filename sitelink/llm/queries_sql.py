"""Brute-force DuckDB reference SQL for the corpus queries that have a single exact result."""

_CONNECTED_COMPONENTS_SQL = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.id, reach.other FROM links JOIN reach ON links.other = reach.id
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id,
       (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id,
       id = component_id AS kept
FROM components
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT doc_id AS id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
items AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
meetings AS (
    SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT m.id, m.other
    FROM meetings m JOIN items a ON a.id = m.id JOIN items b ON b.id = m.other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, n_shingles, component_id FROM items JOIN components USING (id)
"""
