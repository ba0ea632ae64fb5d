"""Tests comparing the movie index and threshold search with brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from couchvote.functions.matrices import to_list_array
from couchvote.models.factor_model import MAX_BLOCK_BYTES_SETTING, FactorModel
from couchvote.runtime import create_literal_df, materialize
from couchvote.serving.index import MovieIndex
from couchvote.serving.pruned import PrunedRecommender
from couchvote.serving.recommender import SHARD_SIZE_SETTING
from couchvote.serving.tiles import MovieBlock
from couchvote.sources.inputs import Inputs
from tests.helpers import assert_same_rows, session_settings


def generate_realistic_factors(
    rng: np.random.Generator, n_rows: int, n_factors: int
) -> np.ndarray:
    """Generate biases and factors with four dominant components, rotated to avoid axis alignment."""
    std_devs = np.where(np.arange(n_factors) < 4, 0.44, 0.08)
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(n_factors, n_factors))
    )[0]
    vectors = [
        rng.normal(0, 0.34, n_rows),
        rng.normal(0, std_devs, (n_rows, n_factors)) @ rotation,
    ]
    return np.round(np.column_stack(vectors) * 1024) / 1024


def make_movie_block(movie_vectors: np.ndarray, global_mean: float) -> MovieBlock:
    weights = np.column_stack([np.ones(len(movie_vectors)), movie_vectors[:, 1:]])
    return MovieBlock(
        "",
        np.arange(len(movie_vectors)),
        weights,
        global_mean + movie_vectors[:, 0],
        (0.5, 5.0),
    )


def brute_force_top_n(
    block: MovieBlock, member_vectors: np.ndarray, n: int
) -> tuple[list, list]:
    scores = block.estimate(member_vectors).min(axis=0)
    top_indices = np.argsort(-scores, kind="stable")[:n]
    return top_indices.tolist(), scores[top_indices].tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 1, 3, 20]),
    st.integers(1, 400),
    st.integers(1, 20),
    st.integers(1, 30),
    st.sampled_from([-np.inf, 0.5, 2.0, 5.0]),
)
def test_search_matches_brute_force_including_ties(
    seed, n_factors, n_movies, n_members, n, min_score
):
    # Coarsely quantized values produce frequent ties and scores clipped at both bounds.
    rng = np.random.default_rng(seed)
    movie_vectors, member_vectors = (
        rng.integers(-3, 4, (k, 1 + n_factors)) / 4 for k in (n_movies, n_members)
    )
    block = make_movie_block(movie_vectors, rng.choice([1, 3, 6]))
    top_indices, scores, _ = MovieIndex(block).search(member_vectors, n, min_score)
    expected = [
        pair
        for pair in zip(*brute_force_top_n(block, member_vectors, n))
        if pair[1] >= min_score
    ]
    assert list(zip(top_indices, scores, strict=True)) == expected


@pytest.mark.parametrize("n_members", [1, 10])
def test_search_scores_small_fraction_of_large_catalogue(n_members):
    rng = np.random.default_rng(1)
    estimate_counts = []
    index = MovieIndex(
        make_movie_block(generate_realistic_factors(rng, 100_000, 100), 3.0)
    )
    for _ in range(20):
        member_vectors = generate_realistic_factors(rng, n_members, 100)
        top_indices, scores, n_estimates = index.search(member_vectors, 10)
        assert (top_indices.tolist(), scores.tolist()) == brute_force_top_n(
            index.block, member_vectors, 10
        )
        estimate_counts.append(n_estimates)
    assert np.mean(estimate_counts) < 0.02 * n_members * 100_000


@pytest.mark.parametrize(
    "limits", [{}, {SHARD_SIZE_SETTING: "16", MAX_BLOCK_BYTES_SETTING: "2000000"}]
)
def test_search_is_exact_and_prunes_most_estimates_with_and_without_sharding(
    spark, limits
):
    rng = np.random.default_rng(2)
    user_vectors = generate_realistic_factors(rng, 300, 16)
    movie_vectors = generate_realistic_factors(rng, 20_000, 16)
    tables = (
        pa.table(
            {
                key: np.arange(len(vectors)),
                "bias": vectors[:, 0],
                "factors": to_list_array(vectors[:, 1:]),
            }
        )
        for key, vectors in (("user_id", user_vectors), ("movie_id", movie_vectors))
    )
    model = FactorModel(
        "user_id", 3.5, 16, *map(materialize, map(spark.createDataFrame, tables))
    )
    # The first group has a third of all users.
    group_ids = np.maximum(np.arange(300) // 10 - 9, 0)
    members_df = create_literal_df(
        spark, enumerate(group_ids), "user_id bigint, group_id bigint"
    )
    with session_settings(spark, limits):
        result = PrunedRecommender(model, model.movies).search_least_misery(
            members_df, 5
        )
        recommendations = result.lists.collect()
        estimate_counts = dict(result.effort.collect())
    expected = [
        (group_id, rank, *entry)
        for group_id in set(group_ids)
        for rank, entry in enumerate(
            zip(
                *brute_force_top_n(
                    make_movie_block(movie_vectors, 3.5),
                    user_vectors[group_ids == group_id],
                    5,
                )
            ),
            1,
        )
    ]
    assert_same_rows(recommendations, expected, tolerance=0)
    assert 0 < estimate_counts[0] < 0.1 * 100 * len(movie_vectors)
    assert (
        0
        < sum(estimate_counts.values())
        < 0.05 * len(user_vectors) * len(movie_vectors)
    )


def test_index_prunes_candidates_in_small_sample_catalogue(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    recommender = PrunedRecommender(inputs.model("group"), inputs.candidates())
    result = recommender.search_best_movies(inputs.groups())
    assert_same_rows(
        result.lists, recommender.best_movies(inputs.groups()), tolerance=0
    )
    assert (
        np.mean([n for _, n in result.effort.collect()])
        < 0.25 * recommender.tiles.n_candidates
    )
