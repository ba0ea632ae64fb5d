"""Exact k-means on embeddings, using a pivot table to prune candidate centroids (LAESA).

Each vector's distances to a few fixed *pivots* are precomputed. By the triangle inequality, the
difference between a vector's and a centroid's distance to any pivot is a lower bound on the
distance between them (Micó, Oncina and Vidal, 1994). Each iteration visits centroids in lower-bound
order and computes the exact distance only if the bound does not exceed the best distance so far.

The table is never shuffled: each iteration emits only per-partition cluster sums. Assignments are
decided on integer distances, so the result is independent of partitioning and row order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.functions.matrices import to_list_array, to_vector
from couchvote.llm.vectors import (
    is_finite_vector,
    pack_rows,
    quantize_vectors,
    unpack_rows,
)
from couchvote.runtime import create_literal_df, materialize, scratch_scope

# Centroids are serialized with every task, so cap their total number of components.
MAX_CENTROID_COMPONENTS = 2**22
_BOUNDS_PER_STEP = 2**16
# Lower bounds use square roots. Relax them by this relative tolerance so rounding cannot prune a tie.
_ROUNDING_TOLERANCE = 1e-12

_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint, n_measured int"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<bigint>, n_members bigint, inertia bigint"
)


@dataclass(frozen=True)
class KMeansConfig:
    """Configuration for k-means clustering.

    Each component ``x`` is quantized to ``floor(scale * x)``. ``n_pivots`` affects only the number
    of distance computations, never the clustering.
    """

    dimensions: int = 64
    n_clusters: int = 16
    n_passes: int = 3
    scale: float = 64
    n_pivots: int = 16
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.dimensions, self.n_clusters, self.n_pivots) < 1
            or self.n_passes < 0
        ):
            raise ValueError(
                f"dimensions, n_clusters or n_pivots is out of range: {self}"
            )
        if self.n_clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"the centroids would have over {MAX_CENTROID_COMPONENTS} components"
            )


class ClusteringResult(NamedTuple):
    """The cluster assignments and per-cluster statistics returned by ``cluster_vectors``."""

    # ``vec_id, cluster, distance`` (squared) and ``n_measured``, the number of unpruned centroids.
    members: DataFrame
    # ``cluster, centroid, n_members`` and ``inertia``, the sum of the members' squared distances.
    clusters: DataFrame


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = np.subtract(points, others, dtype=np.int64)
    return np.vecdot(diffs, diffs)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.column_stack([_squared_distances(points, pivot) for pivot in pivots])
    )


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct pivots from ``points`` by farthest-first traversal."""
    pivot_indices = [0]
    min_dists = _squared_distances(points, points[0])
    while len(pivot_indices) < n_pivots and min_dists.any():
        pivot_indices.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, _squared_distances(points, points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def _find_nearest_centroids(
    points: np.ndarray,
    point_pivot_dists: np.ndarray,
    centroids: np.ndarray,
    centroid_pivot_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, squared distance and number of distance computations.

    ``point_pivot_dists`` and ``centroid_pivot_dists`` hold the precomputed distances to the pivots.
    """
    lower_bounds = np.zeros((len(points), len(centroids)))
    for point_dists, centroid_dists in zip(
        point_pivot_dists.T, centroid_pivot_dists.T, strict=True
    ):
        np.maximum(
            lower_bounds,
            np.abs(point_dists[:, None] - centroid_dists),
            out=lower_bounds,
        )
    lower_bounds -= _ROUNDING_TOLERANCE * (
        point_pivot_dists.max(axis=1, keepdims=True) + centroid_pivot_dists.max(axis=1)
    )

    nearest, n_measured = np.zeros((2, len(points)), np.int32)
    min_dists = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    for candidates in np.argsort(lower_bounds, axis=1).T:
        if not len(
            active := active[
                lower_bounds[active, candidates[active]] <= np.sqrt(min_dists[active])
            ]
        ):
            break
        centroid_ids = candidates[active]
        dists = _squared_distances(points[active], centroids[centroid_ids])
        is_better = (dists < min_dists[active]) | (dists == min_dists[active]) & (
            centroid_ids < nearest[active]
        )
        nearest[active[is_better]], min_dists[active[is_better]] = (
            centroid_ids[is_better],
            dists[is_better],
        )
        n_measured[active] += 1
    return nearest, min_dists, n_measured


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple]:
    """Yield the ids, points and ``_find_nearest_centroids`` results for each chunk of rows."""
    centroid_pivot_dists = _pivot_distances(centroids, pivots)
    chunk_size = max(64, _BOUNDS_PER_STEP // len(centroids))
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        points = unpack_rows(chunk["point"], np.int32)
        point_pivot_dists = unpack_rows(chunk["gaps"], float)
        yield chunk["vec_id"], points, *_find_nearest_centroids(
            points, point_pivot_dists, centroids, centroid_pivot_dists
        )


class PivotTable:
    """Materializes each ``vec_id`` with its quantized, finite ``embedding`` and pivot distances."""

    def __init__(self, vectors_df: DataFrame, pivots: np.ndarray, scale: float):
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = quantize_vectors(batch["embedding"], scale, pivots.shape[1])
                packed = {
                    "point": pack_rows(points),
                    "gaps": pack_rows(_pivot_distances(points, pivots)),
                }
                yield pa.record_batch({"vec_id": batch["vec_id"], **packed})

        schema = "vec_id bigint, point binary, gaps binary"
        self._rows = materialize(vectors_df.mapInArrow(encode_partition, schema))
        self._pivots = pivots

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return ``vec_id, cluster, distance, n_measured``. Ties go to the lowest centroid index."""
        pivots = self._pivots

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            col_names = ["vec_id", "cluster", "distance", "n_measured"]
            for ids, _, *assignments in _assign_clusters(batches, centroids, pivots):
                yield pa.record_batch([ids, *assignments], col_names)

        return self._rows.mapInArrow(assign_partition, _MEMBERS_SCHEMA)

    def move(self, centroids: np.ndarray) -> np.ndarray:
        """Return the floored mean of each cluster's vectors. Empty clusters keep their centroid."""
        pivots = self._pivots
        shape = (len(centroids), 1 + centroids.shape[1])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for _, points, nearest, *_ in _assign_clusters(batches, centroids, pivots):
                np.add.at(
                    totals, nearest, np.insert(points.astype(np.int64), 0, 1, axis=1)
                )
            non_empty = np.flatnonzero(totals[:, 0])
            yield pa.record_batch(
                {"cluster": non_empty, "totals": to_list_array(totals[non_empty])}
            )

        partial_sums_df = self._rows.mapInArrow(
            sum_partition, "cluster bigint, totals array<bigint>"
        )
        grouped = partial_sums_df.select("cluster", F.posexplode("totals")).groupBy(
            "cluster", "pos"
        )
        cluster_ids, positions, values = map(
            to_vector, grouped.sum("col").toArrow().columns
        )
        totals = np.zeros(shape, np.int64)
        totals[cluster_ids, positions] = values
        counts, sums = totals[:, :1], totals[:, 1:]
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _init_centroids(vectors_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    sort_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    hashed_df = vectors_df.select(sort_key.alias("draw"), "embedding")
    sampled_rows = hashed_df.orderBy(F.asc_nulls_last("draw"), "embedding").take(
        config.n_clusters
    )
    embeddings = pa.array(
        [row.embedding for row in sampled_rows], pa.list_(pa.float64())
    )
    return quantize_vectors(embeddings, config.scale, config.dimensions)


def cluster_vectors(
    df: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on the ``embedding`` of each ``vec_id``, using squared Euclidean distance.

    Centroids are initialized from the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    Each iteration updates them to their cluster means, and a final pass assigns the vectors. Ties
    go to the lower cluster id, and empty clusters keep their centroid. With fewer vectors than
    ``n_clusters``, there are only as many clusters as vectors.

    Vectors that are null, have the wrong length or contain a null or non-finite component are
    dropped. Duplicate rows are each counted. Rows with a null id are clustered, but are picked last
    as initial centroids; among rows with the same id, the smaller vector is picked first. Empty
    input returns two empty DataFrames. Other columns are ignored.
    """
    spark = df.sparkSession
    vectors_df = df.selectExpr("bigint(vec_id)", "CAST(embedding AS array<double>)")
    vectors_df = vectors_df.filter(
        (F.size("embedding") == config.dimensions) & is_finite_vector("embedding")
    )
    if not len(centroids := _init_centroids(vectors_df, config)):
        return ClusteringResult(
            create_literal_df(spark, [], _MEMBERS_SCHEMA),
            create_literal_df(spark, [], _CLUSTERS_SCHEMA),
        )

    with scratch_scope(spark) as retain:
        pivot_table = PivotTable(
            vectors_df, choose_pivots(centroids, config.n_pivots), config.scale
        )
        for _ in range(config.n_passes):
            centroids = pivot_table.move(centroids)
        members_df = retain(pivot_table.assign(centroids))
    stats_rows = (
        members_df.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_rows}
    cluster_rows = [
        (i, centroid, *stats_by_cluster.get(i, (0, 0)))
        for i, centroid in enumerate(centroids.tolist())
    ]
    return ClusteringResult(
        members_df, create_literal_df(spark, cluster_rows, _CLUSTERS_SCHEMA)
    )
