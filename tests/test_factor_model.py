"""Tests for model prediction, persistence, fold-in and fits with a unique solution."""

from collections import defaultdict

import numpy as np
import pytest

from couchvote.models.biases import fit_least_squares_biases
from couchvote.models.factor_model import FactorModel, IncompleteModelError
from couchvote.plans import model_quality
from couchvote.plans.exploration_sql import GROUP_PROFILES
from couchvote.plans.shared_sql import SCORED_UPDATES
from couchvote.runtime import create_literal_df
from couchvote.sources.inputs import SCHEMAS
from tests.helpers import LocalModel, assert_same_rows, read_table, run_sql

# User ID, movie ID, estimate, and whether the user and the movie are present in the model.
EXPECTED_ESTIMATES = [
    (1, 20, 3.75, True, True),
    (1, 10, 5.0, True, True),
    (2, 10, 0.5, True, True),
    (1, 99, 4.0, True, False),
    (9, 20, 3.0, False, True),
    (9, 99, 3.5, False, False),
]


@pytest.fixture
def model(spark):
    users = [(1, 0.5, [1.0, 0.5]), (2, -2.0, [-1.0, -1.0])]
    movies = [(10, 0.25, [1.0, 1.0]), (20, -0.5, [0.5, -0.5])]
    schema = SCHEMAS["user_factors"]
    users = create_literal_df(spark, users, schema)
    movies = create_literal_df(spark, movies, schema)
    return FactorModel(
        "user_id", 3.5, 2, users, movies.withColumnRenamed("user_id", "movie_id")
    )


def test_transform_clips_estimates_and_handles_unknown_ids_before_and_after_reload(
    spark, model, tmp_path
):
    pairs_df = create_literal_df(
        spark,
        (row[:2] for row in EXPECTED_ESTIMATES),
        "user_id bigint, movie_id bigint",
    )
    assert_same_rows(model.transform(pairs_df), EXPECTED_ESTIMATES)
    model.save(str(tmp_path))
    assert_same_rows(
        FactorModel.load(spark, str(tmp_path)).transform(pairs_df), EXPECTED_ESTIMATES
    )


@pytest.mark.parametrize(
    "lost", ["_committed/0*", "*/movies/part-*", "*/header/part-*"]
)
def test_load_rejects_incomplete_model(spark, model, tmp_path, lost):
    model.save(str(tmp_path))
    for file in tmp_path.glob(lost):
        file.unlink()
    with pytest.raises(IncompleteModelError):
        FactorModel.load(spark, str(tmp_path))


def test_error_quantiles_are_observed_errors_at_expected_rank(spark, small_dir):
    statement = (
        f"WITH {SCORED_UPDATES} SELECT batch_no, abs(est - rating) FROM scored_updates"
    )
    batch_numbers, errors = np.array(run_sql(small_dir, statement)[1]).T
    rows = model_quality.approx_error_quantiles(spark, small_dir).collect()
    assert len(rows) == 3 * len(set(batch_numbers))
    for batch_no, percentile, n_rows, error in rows:
        batch_errors = errors[batch_numbers == batch_no]
        assert len(batch_errors) == n_rows and error in batch_errors
        assert (
            (batch_errors < error).mean()
            <= percentile / 100
            <= (batch_errors <= error).mean()
        )


def optimal_base_ratings(ratings: list[tuple]) -> list[tuple]:
    """Solve the full normal equations and return ``(side, id, n_ratings, base_rating)`` rows."""
    keys = sorted(
        {("user", row[0]) for row in ratings} | {("movie", row[1]) for row in ratings}
    )
    design_matrix = np.array(
        [[key in (("user", r[0]), ("movie", r[1])) for key in keys] for r in ratings]
    )
    targets = np.array([row[2] for row in ratings])
    counts = design_matrix.sum(axis=0)
    normal_matrix = design_matrix.T @ design_matrix.astype(float) + 0.1 * np.diag(
        counts
    )
    biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (targets - targets.mean())
    )
    return [
        (*key, n, targets.mean() + bias)
        for key, n, bias in zip(keys, counts, biases, strict=True)
    ]


def test_biases_converge_quickly_for_users_with_disjoint_movies(spark):
    ratings = [(1, 10, 5.0), (2, 20, 1.0), (2, 20, 2.0), (3, 30, 4.0), (3, 31, 0.5)]
    ratings_df = create_literal_df(
        spark, ratings, "user_id bigint, movie_id bigint, rating double"
    )
    parameters_df = fit_least_squares_biases(ratings_df, max_steps=4).parameters()
    base_ratings_df = parameters_df.selectExpr(
        "side", "id", "n_ratings", "global_mean + bias"
    )
    assert_same_rows(base_ratings_df, optimal_base_ratings(ratings), 1e-9)


def reference_fold_in(model: LocalModel, ratings: list[tuple]) -> dict[int, tuple]:
    """Fit each unknown subject by ridge regression and return its row count, vector and MSE."""
    rows_by_subject, fits = defaultdict(list), {}
    for subject_id, movie_id, rating, *_ in ratings:
        if subject_id not in model.subjects:
            bias, *factors = model.movies.get(movie_id, model.zeros)
            rows_by_subject[subject_id].append(
                [1.0, *factors, rating - model.mean - bias]
            )
    for subject_id, rows in rows_by_subject.items():
        samples = np.array(rows)
        n_params = len(model.zeros)
        augmented = np.vstack(
            [samples, (0.1 * len(rows)) ** 0.5 * np.eye(n_params, n_params + 1)]
        )
        vector = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
        fits[subject_id] = (
            len(rows),
            vector,
            np.square(samples[:, :-1] @ vector - samples[:, -1]).mean(),
        )
    return fits
