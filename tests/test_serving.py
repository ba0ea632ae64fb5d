from collections import Counter

import numpy as np
import pandas as pd
import pytest

from couchvote.models.factor_model import MAX_BLOCK_BYTES_SETTING, FactorModel
from couchvote.models.movie_mean import MovieMeanModel
from couchvote.models.neighbours import fit_neighbours
from couchvote.operators.catalog import filter_movies_by_id
from couchvote.operators.strategies import STRATEGIES
from couchvote.plans import recommendations, recommendations_sql
from couchvote.runtime import create_literal_df
from couchvote.serving import requests
from couchvote.serving.recommender import (
    SHARD_SIZE_SETTING,
    MatrixRecommender,
    FastRecommender,
    create_recommender,
)
from couchvote.sources.inputs import SCHEMAS, Inputs
from couchvote.sources.stored import StoredTable
from tests.helpers import (
    LocalModel,
    assert_same_rows,
    get_top_ten,
    members_by_group,
    sum_plan_metric,
    read_table,
    run_sql,
    session_settings,
)


class OpaqueModel:
    """Model wrapper that exposes only `transform`, hiding the factor vectors."""

    def __init__(self, model):
        self.transform = model.transform


def test_pairwise_recommender_matches_matrix_recommender(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    seen_df = create_literal_df(
        spark, [(0, 101), (0, 110), (7, -3)], "group_id bigint, movie_id bigint"
    )
    model = inputs.model("member")
    matrix_df, pairwise_df = (
        create_recommender(variant, inputs.candidates()).group_lists(
            inputs.members(), STRATEGIES, seen=seen_df
        )
        for variant in (model, OpaqueModel(model))
    )
    assert_same_rows(pairwise_df, matrix_df)


def test_recommender_supports_model_without_factors(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    recommender = create_recommender(
        MovieMeanModel(inputs.valid_ratings()), inputs.candidates()
    )
    means = inputs.valid_ratings().toPandas().groupby("movie_id")["rating"].mean()
    recs_df = recommender.best_movies(spark.range(1).toDF("group_id")).drop("group_id")
    assert_same_rows(recs_df, get_top_ten(means.index, means))


def test_candidates_are_broadcast_only_within_the_size_limit(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    assert (
        MatrixRecommender(inputs.model("group"), inputs.candidates()).tiles.n_blocks
        == 1
    )
    with session_settings(spark, {MAX_BLOCK_BYTES_SETTING: "2000"}):
        assert (
            MatrixRecommender(inputs.model("group"), inputs.candidates()).tiles.n_blocks
            == 3
        )


def test_recommends_for_requested_groups_including_unknown_ids(spark, awkward_dir):
    recs_df = recommendations.recommend_from_group_model(
        spark, awkward_dir, [0, 0, 12345], n=4
    )
    _, all_recs = run_sql(awkward_dir, recommendations_sql.GROUP_MODEL_TITLES)
    # Group 5 is also missing from the group model, so group 12345 gets the same cold-start list.
    group_id_map = {0: 0, 5: 12345}
    expected = [
        (group_id_map[group], *entry)
        for group, *entry in all_recs
        if group in group_id_map
    ]
    assert_same_rows(recs_df, (row for row in expected if row[1] <= 4))


def test_recommends_for_ad_hoc_user_group(spark, awkward_dir):
    users = members_by_group(awkward_dir)[7]
    titles_df = recommendations.recommend_for_users(
        spark, awkward_dir, users * 2, "borda_count"
    )
    _, all_recs = run_sql(awkward_dir, recommendations_sql.BORDA_TITLES)
    assert titles_df.collect() == sorted(row[1:] for row in all_recs if row[0] == 7)


def test_rejected_requests_are_stored_and_get_no_response(spark, small_dir, tmp_path):
    responses_df = recommendations.recommend_for_member_requests(
        spark, small_dir, str(tmp_path)
    )
    rejected_ids = [
        row.request_id
        for row in StoredTable(spark, f"{tmp_path}/refused").read().collect()
    ]
    request_ids = {
        row[0] for row in read_table(small_dir, "rec_requests") if "member" in row
    }
    served_ids = {row.request_id for row in responses_df.collect()}
    assert rejected_ids and sorted(rejected_ids) == sorted(request_ids - served_ids)


def test_rejected_requests_are_reported_once_with_a_reason(spark):
    requests_by_reason = {
        None: ([1, None, 1], "average", 3),
        "unknown_strategy": ([1], "Average", 3),
        "no_members": ([None], "fairness", 3),
        "bad_list_length": ([1], "fairness", None),
    }
    rows = [
        (i, None, "member", None, *request)
        for i, request in enumerate(requests_by_reason.values())
    ] * 2
    validated_df = requests.validate_member_requests(
        create_literal_df(spark, rows, SCHEMAS["rec_requests"])
    )
    assert_same_rows(
        validated_df.select("request_id", "reason"), enumerate(requests_by_reason)
    )
    assert requests.refused(validated_df).count() == 3


def test_filter_movies_by_id_returns_each_match_once(spark, awkward_dir):
    ids_df = create_literal_df(spark, zip([103, 105, 105, 99]), "movie_id bigint")
    titles_df = filter_movies_by_id(
        Inputs(spark, awkward_dir).table("movies"), ids_df
    ).select("title")
    assert_same_rows(titles_df, [("Same",), ("same",)])


@pytest.fixture(scope="module")
def true_estimates(spark, medium_dir):
    """Map each group to a pandas DataFrame of exact predictions (members x candidate movies)."""
    inputs = Inputs(spark, medium_dir)
    model = LocalModel.of(inputs.model("member"))
    candidates = [row.movie_id for row in inputs.candidates().collect()]
    return {
        group: pd.DataFrame(model.estimates(users, candidates), columns=candidates)
        for group, users in members_by_group(medium_dir).items()
    }


def get_listed_and_true_scores(
    recs: list, scores_by_group: dict[int, pd.Series]
) -> np.ndarray:
    """Return the reported scores, the true scores, and each group's true tenth-best score."""
    assert Counter(row.group_id for row in recs) == dict.fromkeys(scores_by_group, 10)
    cutoffs = {
        group: scores.nlargest(10).iloc[-1] for group, scores in scores_by_group.items()
    }
    return np.array(
        [(score, scores_by_group[g][movie], cutoffs[g]) for g, _, movie, score in recs]
    ).T


def test_approx_average_returns_exact_scores_and_top_ten(
    spark, medium_dir, true_estimates
):
    recs = recommendations.approx_average_recommendations(spark, medium_dir).collect()
    scores_by_group = {group: pdf.mean() for group, pdf in true_estimates.items()}
    scores, true_scores, cutoffs = get_listed_and_true_scores(recs, scores_by_group)
    assert scores == pytest.approx(true_scores, abs=1e-12)
    assert (true_scores >= cutoffs - 1e-12).all()


def test_approx_borda_scores_are_within_tolerance(spark, medium_dir, true_estimates):
    recs = recommendations.approx_borda_recommendations(spark, medium_dir).collect()
    scores_by_group = {
        group: pdf.rank(axis=1, pct=True).mean()
        for group, pdf in true_estimates.items()
    }
    scores, true_scores, cutoffs = get_listed_and_true_scores(recs, scores_by_group)
    assert scores == pytest.approx(true_scores, abs=0.01)
    assert (true_scores >= cutoffs - 0.02).all()


@pytest.mark.parametrize(
    "job",
    [
        recommendations.approx_average_recommendations,
        recommendations.approx_borda_recommendations,
    ],
)
def test_approx_recommendations_are_independent_of_block_and_shard_size(
    spark, small_dir, job
):
    expected = job(spark, small_dir).collect()
    with session_settings(
        spark, {MAX_BLOCK_BYTES_SETTING: "300000", SHARD_SIZE_SETTING: "4"}
    ):
        assert_same_rows(job(spark, small_dir), expected)


def test_multi_block_borda_count_does_not_shuffle_pairs(spark, small_dir):
    with session_settings(spark, {MAX_BLOCK_BYTES_SETTING: "300000"}):
        recs_df = recommendations.recommend_borda_count(spark, small_dir)
        recs_df.collect()
    assert 0 < sum_plan_metric(recs_df, "shuffleRecordsWritten") < 2000


def make_single_factor_model(
    spark, users: list[tuple], movies: list[tuple]
) -> FactorModel:
    """Build a rank-1 model with global mean 2.5 from (bias, factor) pairs; IDs start at 0."""
    factor_dfs = (
        create_literal_df(
            spark,
            [
                (entity_id, bias, [factor])
                for entity_id, (bias, factor) in enumerate(pairs)
            ],
            f"{id_col} bigint, bias double, factors array<double>",
        )
        for id_col, pairs in (("user_id", users), ("movie_id", movies))
    )
    return FactorModel("user_id", 2.5, 1, *factor_dfs)


def test_approx_average_handles_predictions_clipped_to_min_rating(spark):
    model = make_single_factor_model(
        spark, [(-2, -1), (0, 1)], [(0.1, 0)] * 10 + [(0, 2)] * 10
    )
    members_df = create_literal_df(
        spark, [(0, 7, 0), (1, 7, 1)], SCHEMAS["user_groups"]
    )
    recs_df = FastRecommender(model, model.movies.select("movie_id")).group_lists(
        members_df, "average"
    )
    assert_same_rows(
        recs_df.select("movie_id", "score"), [(movie, 2.5) for movie in range(10, 20)]
    )


def test_requested_movies_are_scored_for_all_members(spark, any_layout):
    model = make_single_factor_model(
        spark, [(1, 0), (0, 1)], [(0, 1), (0.5, -1), (0, 9)]
    )
    members_df = create_literal_df(
        spark, [(0, 7, 0), (1, 7, 1), (2, 8, 0)], SCHEMAS["user_groups"]
    )
    pairs_df = create_literal_df(
        spark, [(7, 1), (7, 2)], "group_id bigint, movie_id bigint"
    )
    recommender = MatrixRecommender(model, model.movies.select("movie_id"))
    scores_df = recommender.group_scores(
        members_df, pairs_df, ["average", "least_misery"]
    ).drop("group_id")
    average_rows = [("average", 1, 3.0), ("average", 2, 4.25)]
    assert_same_rows(
        scores_df, [*average_rows, ("least_misery", 1, 2.0), ("least_misery", 2, 3.5)]
    )


def test_neighbour_model_adjusts_ratings_by_item_deviations(spark, any_layout):
    rows = [
        (1, 1, 5),
        (1, 2, 3),
        (1, 3, 2),
        (2, 1, 2),
        (2, 1, 4),
        (2, 2, 4),
        (3, 2, 2),
        (3, 3, 5),
    ]
    ratings_df = create_literal_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    model = fit_neighbours(ratings_df)
    candidates_df = create_literal_df(
        spark, [(1, "old"), (9, "new")], "movie_id bigint, shelf string"
    )
    recs_df = create_recommender(model, candidates_df).best_movies(
        spark.range(3, 5).toDF("user_id")
    )
    # Movie 1 averages 0.5 stars above movie 2 (users 1 and 2) and 3 stars above movie 3 (user 1).
    known_user_rows = [(3, 1, (2 * 2.5 + 8) / 3), (3, 9, 3.5)]
    cold_start_rows = [(4, 1, 24 / 7), (4, 9, 24 / 7)]
    assert_same_rows(
        recs_df.select("user_id", "movie_id", "score"),
        known_user_rows + cold_start_rows,
    )
