"""Test the seven aggregation strategies on a hand-computed example where their results all differ."""

from math import log

import numpy as np
import pytest

from couchvote.operators import evaluation
from couchvote.operators.strategies import (
    with_borda_points,
    get_member_estimates,
    aggregate_estimates,
)
from couchvote.plans import list_quality
from couchvote.plans.list_quality_sql import HITS_PER_GROUP
from couchvote.runtime import create_literal_df
from couchvote.sources.inputs import SCHEMAS
from tests.helpers import assert_same_rows, run_sql

MEMBERS = [(1, 0, 0), (2, 0, 1), (3, 0, 2), (4, 1, 0), (5, 2, 0)]

# user_id -> movie_id -> (actual rating, predicted rating)
PREDICTIONS = {
    1: {10: (5.0, 5.0), 20: (3.0, 3.0), 30: (2.0, 3.0), 50: (1.0, 1.0)},
    2: {10: (4.0, 5.0), 20: (3.0, 4.0), 40: (5.0, 3.75), 50: (3.5, 2.0)},
    3: {10: (1.0, 0.5), 20: (2.5, 3.0), 30: (4.5, 5.0), 50: (2.0, 1.5), 60: (0.5, 1.0)},
    4: {10: (5.0, 4.0)},
}

# Per strategy: group 0's top three (movie_id, score) pairs and their distinct hit count.
EXPECTED_LISTS = {
    "average": ([(30, 4.0), (40, 3.75), (10, 3.5)], 1),
    "additive_utilitarian": ([(10, 10.5), (20, 10.0), (30, 8.0)], 2),
    "multiplicative": ([(20, log(36)), (30, log(15)), (10, log(12.5))], 2),
    "least_misery": ([(40, 3.75), (20, 3.0), (30, 3.0)], 1),
    "highest_frequency": ([(10, 3.0), (20, 3.0), (50, 3.0)], 2),
    "borda_count": ([(20, 9.5), (10, 9.0), (30, 7.5)], 2),
    "fairness": ([(10, 5.0), (10, 5.0), (30, 5.0)], 1),
}


@pytest.fixture
def members(spark):
    return create_literal_df(spark, MEMBERS, SCHEMAS["user_groups"])


@pytest.fixture
def estimates(spark, members):
    rows = [
        (user, movie, *by_movie[movie])
        for user, by_movie in PREDICTIONS.items()
        for movie in by_movie
    ]
    return get_member_estimates(
        create_literal_df(spark, rows, SCHEMAS["member_predictions"]), members
    )


def test_each_strategy_returns_expected_ranking(estimates):
    expected = [
        (0, strategy, rank, *entry)
        for strategy, (entries, _) in EXPECTED_LISTS.items()
        for rank, entry in enumerate(entries, 1)
    ]
    assert_same_rows(
        aggregate_estimates(estimates, n=3).filter("group_id = 0"), expected, 1e-9
    )


@pytest.mark.parametrize("n, movies", [(2, [10, 10]), (5, [10, 10, 30])])
def test_fairness_selects_at_most_one_movie_per_member(estimates, n, movies):
    recs_df = aggregate_estimates(estimates, "fairness", n).filter("group_id = 0")
    assert_same_rows(recs_df.select("rank", "movie_id"), enumerate(movies, 1))


def test_tied_estimates_get_average_borda_points(estimates):
    points_df = (
        with_borda_points(estimates).filter("user_id = 1").select("movie_id", "points")
    )
    assert_same_rows(points_df, [(50, 1.0), (20, 2.5), (30, 2.5), (10, 4.0)])


@pytest.mark.parametrize("names", ["most_pleasure", ["average", "AVERAGE"], []])
def test_rejects_unknown_strategies(estimates, names):
    with pytest.raises(ValueError, match="choose from average"):
        aggregate_estimates(estimates, names)


def test_precision_counts_distinct_hits_over_all_groups(estimates, members):
    relevant_df = evaluation.relevant_movies(estimates)
    assert_same_rows(relevant_df, [(0, 10, 2), (0, 20, 2)])
    precision_df = evaluation.strategy_precision(
        aggregate_estimates(estimates, n=3), relevant_df, members, 3
    )
    assert_same_rows(
        precision_df,
        ((name, hits, 3, hits / 9) for name, (_, hits) in EXPECTED_LISTS.items()),
    )


def test_profile_precision_uses_k_as_denominator_for_short_lists(estimates):
    single_user_groups_df = estimates.selectExpr(
        "user_id AS group_id", "movie_id", "rating", "est"
    )
    metrics_df = evaluation.compute_profile_metrics(single_user_groups_df, k=3)
    assert_same_rows(metrics_df, [(4, 5, 5 / 12, 9.0625 / 14)])


def test_confidence_interval_half_width_is_about_two_standard_errors(spark, medium_dir):
    _, group_rows = run_sql(medium_dir, HITS_PER_GROUP)
    intervals = list_quality.strategy_precision_intervals(spark, medium_dir).collect()
    assert {row.strategy for row in intervals} == set(EXPECTED_LISTS)
    for strategy, mean, low, high in intervals:
        values = np.array([row[-1] for row in group_rows if row[1] == strategy])
        standard_error = values.std() / len(values) ** 0.5
        assert mean == pytest.approx(values.mean())
        assert [mean - low, high - mean] == pytest.approx(
            [1.96 * standard_error] * 2, rel=0.2
        )
