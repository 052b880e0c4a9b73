"""Brute-force DuckDB SQL implementations of the exact corpus jobs, over views named after the corpus tables."""


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components over vertices `node(id)` and edges `link(one, other)`. Edges must be listed in both directions.
_COMPONENTS_CTE = """
    reached(id, origin) AS (
        SELECT id, id FROM node
        UNION
        SELECT other, origin FROM reached JOIN link ON one = id WHERE origin < other
    ),
    component AS (SELECT id, min(origin) AS component_id, id = min(origin) AS kept FROM reached GROUP BY id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE node AS (
    SELECT doc_id AS id, greatest(len(words) - 3, sign(len(words))) AS starts,
           list_distinct([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, starts + 1)]) AS shingles
    FROM (SELECT doc_id, {_words(_LOWERCASE_TEXT)} AS words FROM documents)
), posting AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM node
), link AS (
    SELECT a.id AS one, b.id AS other FROM posting AS a JOIN posting AS b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, kept FROM node JOIN component USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE node AS (SELECT vec_id AS id FROM embeddings), usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), link AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, kept FROM component LEFT JOIN link ON one = id GROUP BY ALL
"""

REMOVED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_words("text")} AS words FROM documents), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM split
), covered AS (
    SELECT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split)
    ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (doc_id)
"""
