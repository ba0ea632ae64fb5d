from hashlib import sha256
from math import inf, nan

import numpy as np
import pytest

from couchvote.llm import jobs
from couchvote.llm.clustering import KMeansConfig, choose_pivots, cluster_vectors
from couchvote.llm.jobs_sql import EMBEDDING_CLUSTERS_SQL
from couchvote.runtime import create_literal_df
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS = "vec_id bigint, embedding array<double>"


def reference_k_means(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], list[tuple]]:
    """Return the cluster assignments and clusters, computing all distances in every iteration."""

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    ids, vectors = zip(*sorted(rows, key=sampling_key), strict=True)
    points = np.floor(config.scale * np.array(vectors)).astype(int)
    centroids = points[: config.n_clusters].copy()
    for iteration in range(config.n_passes + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for k in set(nearest) if iteration < config.n_passes else ():
            centroids[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
    clusters = [
        (k, centroid, (nearest == k).sum(), min_distances[nearest == k].sum())
        for k, centroid in enumerate(centroids.tolist())
    ]
    return list(zip(ids, nearest, min_distances, strict=True)), clusters


def assert_matches_reference_k_means(
    vectors_df, rows: list[tuple], config: KMeansConfig
) -> list:
    assignments, clusters = (df.collect() for df in cluster_vectors(vectors_df, config))
    expected_assignments, expected_clusters = reference_k_means(rows, config)
    assert_same_rows([row[:3] for row in assignments], expected_assignments)
    assert_same_rows(clusters, expected_clusters)
    return assignments


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.cluster_embeddings(spark, medium_dir), medium_dir, EMBEDDING_CLUSTERS_SQL
    )


def test_pivots_prune_most_distance_computations_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(rng.normal(0, 1, (12, 16))[rng.integers(12, size=3000)], 0.1)
    rows = list(enumerate(vectors.tolist()))
    config = KMeansConfig(16, n_clusters=40, n_pivots=6)
    vectors_df = create_literal_df(spark, rows, VECTORS).repartition(5)
    assignments = assert_matches_reference_k_means(vectors_df, rows, config)
    assert np.mean([row.n_measured for row in assignments]) < 0.2 * config.n_clusters


@pytest.mark.parametrize("dimensions", [1, 2])
def test_handles_ties_and_duplicate_vectors(spark, any_layout, dimensions):
    # On a small grid, many distances are equal to each other and to their bounds.
    grid = (
        np.random.default_rng(1)
        .integers(-6, 7, (400, dimensions))
        .astype(float)
        .tolist()
    )
    rows = list(enumerate(grid + [[3.0] * dimensions] * 200))
    config = KMeansConfig(dimensions, n_clusters=9, n_passes=2, scale=1, n_pivots=2)
    assert_matches_reference_k_means(
        create_literal_df(spark, rows, VECTORS), rows, config
    )


def test_distances_are_exact_beyond_double_precision(spark):
    large_value = float(2**29)
    rows = list(
        enumerate(
            [
                [large_value, 1.0],
                [-large_value, 0.0],
                [0.0, 0.0],
                [0.0, 1.0],
                [1.0, large_value],
            ]
        )
    )
    config = KMeansConfig(2, n_clusters=2, n_passes=0, scale=1)
    assert_matches_reference_k_means(
        create_literal_df(spark, rows, VECTORS), rows, config
    )


def test_handles_edge_case_rows_conflicting_columns_and_fewer_vectors_than_clusters(
    spark,
):
    valid_rows = [
        (None, [0.5, 0.5]),
        (-5, [0.1, -0.1]),
        (-5, [0.0, 0.9]),
        *[(2**62, [-1.0, 0.0])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
    ]
    vectors_df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], VECTORS
    )
    conflicting_df = with_conflicting_columns(
        vectors_df, "cluster", "distance", "point", "gaps", "draw"
    )
    assert_matches_reference_k_means(
        conflicting_df, valid_rows, KMeansConfig(2, n_passes=1)
    )


def test_handles_empty_or_all_null_input(spark, tmp_path):
    null_vector_df = create_literal_df(
        spark, [(1, None, 0)], jobs.SCHEMAS["embeddings"]
    )
    assert [df.collect() for df in cluster_vectors(null_vector_df.limit(0))] == [[], []]
    null_vector_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.cluster_embeddings(spark, str(tmp_path)).collect() == []


def test_pivots_are_far_apart_and_distinct():
    points = np.array([[0], [1], [10], [10], [4]])
    assert choose_pivots(points, 3).ravel().tolist() == [0, 10, 4]
    assert len(choose_pivots(points, 9)) == 4


def test_rejects_overflowing_values_and_too_many_clusters(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        cluster_vectors(
            create_literal_df(spark, [(1, [1e30])], VECTORS), KMeansConfig(1)
        )
    with pytest.raises(ValueError, match="components"):
        KMeansConfig(n_clusters=10**6)
