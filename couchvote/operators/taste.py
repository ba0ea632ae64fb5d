"""Balanced clustering of users by the similarity of their factor vectors.

Users are sorted along a Z-order curve over the principal axes of their factors and partitioned into
*neighbourhoods* of bounded size. Each neighbourhood is then recursively bisected along its own
principal axis, within a single task, until only individual groups remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import GROUP_SIZE
from couchvote.functions.columns import deterministic_uniform, integer_divide
from couchvote.functions.matrices import to_list_array, to_matrix, to_vector
from couchvote.operators.grouping import validate_user_count, assign_groups_by_position
from couchvote.operators.ranking import with_sorted_position
from couchvote.runtime import checkpoint, get_task_count

_Z_ORDER_BITS = 30
_POWER_ITERATIONS = 8


def taste_groups(
    users: DataFrame, group_size: int = GROUP_SIZE, neighbourhood_size: int = 2_000
) -> DataFrame:
    """Cluster all ``users`` by their ``factors`` into groups whose sizes differ by at most one.

    Returns ``user_id, group_id, distance``, the squared distance from the group's centroid.
    """
    users = users.select("user_id", "factors")
    moments = _compute_moments(users)
    validate_user_count(round(moments[0, 0]), group_size)
    # Jitter breaks ties between identical vectors, so that a large set of them can be split.
    sort_key = _compute_z_order(moments) + deterministic_uniform(0, "taste", "user_id")
    sort_keys = checkpoint(users.select("user_id", sort_key.alias("place")))
    assignments = assign_groups_by_position(
        with_sorted_position(sort_keys, ["place", "user_id"]), group_size
    )
    neighbourhood = integer_divide(
        F.col("group_id"), max(1, neighbourhood_size // group_size)
    )
    return (
        users.join(assignments.select("user_id", "group_id"), "user_id")
        .withColumn("neighbourhood", neighbourhood.cast("int"))
        .repartitionById(get_task_count(users.sparkSession), "neighbourhood")
        .groupBy("neighbourhood")
        .applyInArrow(
            _reassign_groups, "user_id bigint, group_id bigint, distance double"
        )
    )


def _compute_moments(users: DataFrame) -> np.ndarray:
    """Return the Gram matrix of ``(1, factors)``, holding the count, sums and second moments."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.insert(to_matrix(batch["factors"], -1), 0, 1.0, axis=1)
            for batch in batches
        )
        gram = sum(matrix.T @ matrix for matrix in matrices)
        yield pa.record_batch(
            {"cells": to_list_array(np.reshape(gram, (1, -1)).astype(float))}
        )

    cells = (
        users.select("factors")
        .mapInArrow(sum_outer_products, "cells array<double>")
        .select(F.posexplode("cells"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")
    )
    dim = round(cells.num_rows**0.5)
    return to_vector(cells["total"]).reshape(dim, dim) if dim else np.zeros((1, 1))


def _compute_z_order(moments: np.ndarray) -> Column:
    """Return each user's Z-order index, where each bit bisects the longest remaining axis."""
    # Round away floating-point noise from the summation order, so that runs are reproducible.
    moments = np.round(moments / moments[0, 0], 9)
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    spans = 6 * np.sqrt(np.maximum(variances, 1e-18))
    if not len(spans):
        return F.lit(0)

    @F.arrow_udf("bigint")
    def encode_z_order(factors: pa.Array) -> pa.Array:
        projections = (to_matrix(factors, len(mean)) - mean) @ axes
        coords = np.clip(projections / spans + 0.5, 0, 1)
        remaining_spans = spans.copy()
        z_values = np.zeros(len(factors), dtype=np.int64)
        for _ in range(_Z_ORDER_BITS):
            axis = remaining_spans.argmax()
            is_upper = coords[:, axis] >= 0.5
            coords[:, axis] = 2 * coords[:, axis] - is_upper
            remaining_spans[axis] /= 2
            z_values = 2 * z_values + is_upper
        return pa.array(z_values)

    return encode_z_order("factors")


def _argsort_by_principal_axis(vectors: np.ndarray) -> np.ndarray:
    """Return indices that sort vectors along their principal axis, estimated by power iteration."""
    centred = vectors - vectors.mean(axis=0)
    axis = centred[np.einsum("uf,uf->u", centred, centred).argmax()]
    for _ in range(_POWER_ITERATIONS):
        axis = (centred @ axis) @ centred
        axis /= np.sqrt(axis @ axis) or 1.0
    return np.argsort(centred @ axis, kind="stable")


def _reassign_groups(neighbourhood: pa.Table) -> pa.Table:
    """Reassign a neighbourhood's users to its groups by recursive bisection, preserving sizes."""
    users = neighbourhood.sort_by("user_id")
    vectors = to_matrix(users["factors"], len(users["factors"][0]))
    assignments = np.empty(len(vectors), dtype=np.int64)
    distances = np.empty(len(vectors))
    stack = [(np.arange(len(vectors)), np.sort(to_vector(users["group_id"])))]
    while stack:
        indices, group_ids = stack.pop()
        if group_ids[0] == group_ids[-1]:
            assignments[indices] = group_ids
            distances[indices] = np.square(
                vectors[indices] - vectors[indices].mean(axis=0)
            ).sum(axis=1)
        else:
            indices = indices[_argsort_by_principal_axis(vectors[indices])]
            mid = np.searchsorted(
                group_ids, (group_ids[0] + group_ids[-1]) // 2, side="right"
            )
            stack += [
                (indices[:mid], group_ids[:mid]),
                (indices[mid:], group_ids[mid:]),
            ]
    return pa.table(
        {"user_id": users["user_id"], "group_id": assignments, "distance": distances}
    )
