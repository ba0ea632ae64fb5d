"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, least(len(words), greatest(len(words) - 4, 1)))]) AS shingles
    FROM worded),
entries AS (SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
components AS (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN components USING (doc_id)"""

_IS_FINITE_SQL = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"


def _assignment_cte(iteration: int) -> str:
    return f"""
assigned_{iteration} AS (
    SELECT vec_id, point, cluster, centroid, CAST(list_sum([
        (point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)
    ]) AS BIGINT) AS distance
    FROM points, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""


def _centroid_update_cte(iteration: int) -> str:
    return f"""{_assignment_cte(iteration)},
centroids_{iteration + 1} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(component ORDER BY i) AS mean FROM (
            SELECT cluster, i, CAST(floor(sum(point[i]) / count(*)) AS BIGINT) AS component
            FROM assigned_{iteration}, range(1, 65) places(i) GROUP BY cluster, i)
        GROUP BY cluster) USING (cluster)),"""


EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
        [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND {_IS_FINITE_SQL}),
centroids_0 AS (
    SELECT CAST(row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS INTEGER) AS cluster,
        point AS centroid
    FROM points QUALIFY cluster < 16),{_centroid_update_cte(0)}{_centroid_update_cte(1)}{_centroid_update_cte(2)}{_assignment_cte(3)}
SELECT vec_id, cluster, distance,
    CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
    CAST(sum(distance) OVER () AS BIGINT) AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3"""

TRAINING_TRIPLES_SQL = f"""
WITH points AS (
    SELECT vec_id, label, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS point
    FROM embeddings WHERE label IS NOT NULL AND {_IS_FINITE_SQL}),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        CAST(list_inner_product(a.point, b.point) AS BIGINT) AS score
    FROM points a JOIN points b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
    CAST(row_number() OVER (
        PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5"""
