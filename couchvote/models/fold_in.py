"""Fold-in: fit vectors for new users or groups while holding the movie vectors fixed."""

from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.functions.matrices import to_matrix, to_vector
from couchvote.models.factor_model import FactorModel
from couchvote.runtime import get_task_count

_FITS_PER_BATCH = 1_000


def fold_in(model: FactorModel, ratings: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Fit a ridge regression for each subject in ``ratings`` that is not in the model.

    Returns the id, ``n_ratings``, and the ``bias`` and ``factors`` that minimise the subject's
    unclipped ``mse`` plus ``penalty`` times their squared L2 norm. Repeated ratings are aggregated
    before the shuffle and the normal equations are accumulated batch by batch, so memory use does
    not depend on the number of ratings per subject.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the solution to be unique")
    subject = model.subject
    global_mean = model.global_mean
    output_columns = [subject, "n_ratings", "bias", "factors", "mse"]

    def fit_sorted_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            item
            for batch in batches
            for item in _compute_moments(batch, subject, global_mean)
        )
        fits = (
            (subject_id, *_solve_ridge(sum(moments for _, moments in group), penalty))
            for subject_id, group in groupby(partials, itemgetter(0))
        )
        for chunk in batched(fits, _FITS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), output_columns)

    n_tasks = get_task_count(ratings.sparkSession)
    pair_stats = (
        ratings.groupBy(F.col(subject).cast("bigint").alias(subject), "movie_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("rating"),
            F.var_pop("rating").alias("variance"),
        )
        .repartition(n_tasks, subject)
        .join(model.subjects, subject, "left_anti")
    )
    schema = f"{subject} bigint, n_ratings bigint, bias double, factors array<double>, mse double"
    return (
        model.with_vectors(pair_stats, "movie_id", like=ratings)
        # Spark skips this shuffle if the movies were broadcast.
        .repartition(n_tasks, subject)
        .sortWithinPartitions(subject)
        .mapInArrow(fit_sorted_partition, schema)
    )


def _compute_moments(
    batch: pa.RecordBatch, subject: str, global_mean: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum the outer products of (1, factors, target) over each subject's consecutive rows."""
    ids, counts, variance = (
        to_vector(batch[name]) for name in (subject, "n", "variance")
    )
    movie_vectors = to_matrix(batch["vector"], -1)
    target = to_vector(batch["rating"]) - global_mean - movie_vectors[:, 0]
    terms = np.column_stack([np.ones(len(ids)), movie_vectors[:, 1:], target])
    for start, end in pairwise(
        [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
    ):
        segment = slice(start, end)
        moments = terms[segment].T @ (terms[segment] * counts[segment, None])
        moments[-1, -1] += counts[segment] @ variance[segment]
        yield ids[start], moments


def _solve_ridge(
    moment_sums: np.ndarray, penalty: float
) -> tuple[int, float, np.ndarray, float]:
    n_ratings = round(moment_sums[0, 0])
    moments = moment_sums / n_ratings
    regularized_gram = moments[:-1, :-1] + penalty * np.eye(len(moments) - 1)
    solution = np.linalg.solve(regularized_gram, moments[:-1, -1])
    residual_weights = np.append(solution, -1.0)
    return (
        n_ratings,
        solution[0],
        solution[1:],
        max(residual_weights @ moments @ residual_weights, 0.0),
    )
