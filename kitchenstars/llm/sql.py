"""Brute-force DuckDB reference queries for testing near-duplicate clustering on small tables."""

from __future__ import annotations


def _connected_components_sql(table: str, key: str) -> str:
    return f"""reached(id, other) AS (
    SELECT {key}, {key} FROM {table}
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (SELECT id AS {key}, min(other) AS component_id FROM reached GROUP BY id)"""


NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start
        FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b
        USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), {_connected_components_sql("documents", "doc_id")}
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN sizes USING (doc_id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
        AND (list_min(embedding) < 0 OR list_max(embedding) > 0)
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), {_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, count(other) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON id = vec_id GROUP BY vec_id, component_id"""
