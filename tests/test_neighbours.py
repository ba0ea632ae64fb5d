"""Tests for the neighbour model's sparse store, using dense matrices as the reference."""

from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from couchvote.models import neighbours
from couchvote.models.factor_model import MAX_BLOCK_BYTES_SETTING
from couchvote.models.neighbours import NEIGHBOUR_DTYPE, CoRatings, fit_neighbours
from couchvote.runtime import create_literal_df, list_materialized_files
from couchvote.serving.recommender import create_recommender
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_same_rows,
    generate_low_rank_ratings,
    session_settings,
)


@pytest.mark.parametrize("max_bytes", [20_000, 2**27])
def test_estimates_match_dense_reference(spark, max_bytes):
    ratings = [
        (user_id - 2**60, *rest)
        for user_id, *rest in generate_low_rank_ratings(500, hot_share=1 / 3)
    ]
    ratings.append((150, 60, 2.0))
    counts, rating_sums = np.zeros((2, 152, 63))
    for user_id, movie_id, rating in ratings:
        counts[user_id, movie_id] += 1
        rating_sums[user_id, movie_id] += rating
    rated_mask = np.sign(counts)
    means = rating_sums / np.maximum(counts, 1)
    n_raters = rated_mask.T @ rated_mask * (1 - np.eye(63))
    deviation_sums = rated_mask.T @ means - means.T @ rated_mask
    totals = means @ n_raters + rated_mask @ deviation_sums
    n_pairs = rated_mask @ n_raters
    fallback_means = [
        [row[row > 0].mean() if row.any() else means[means > 0].mean()] for row in means
    ]
    expected = np.where(
        n_pairs > 0, totals / np.maximum(n_pairs, 1), fallback_means
    ).clip(0.5, 5)

    with session_settings(spark, {MAX_BLOCK_BYTES_SETTING: str(max_bytes)}):
        model = fit_neighbours(create_literal_df(spark, ratings, RATINGS_SCHEMA))
        recommender = create_recommender(model, spark.range(63).toDF("movie_id"))
        estimates_df = recommender.estimates(spark.range(152).toDF("user_id"))
        assert_same_rows(
            estimates_df, [(*pair, value) for pair, value in np.ndenumerate(expected)]
        )


def test_storage_and_reads_scale_with_co_rated_pairs_not_catalogue_size(spark):
    # Each user rates two of 50,000 movies. Dense co-rating matrices would take 40 GB.
    ratings_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS user_id",
        "(id + 1) DIV 2 % 50000 AS movie_id",
        "1D + id % 2 AS rating",
    )
    model = fit_neighbours(ratings_df)
    (n_bytes,) = model.co_ratings.agg(F.sum(F.length("neighbours"))).first()
    assert (model.n_movies, n_bytes) == (50_000, 100_000 * NEIGHBOUR_DTYPE.itemsize)

    store = CoRatings(list_materialized_files(model.co_ratings), 50_000)
    original_read = pq.ParquetFile.read_row_group
    with patch.object(
        pq.ParquetFile, "read_row_group", autospec=True, side_effect=original_read
    ) as mock_read:
        rows = {
            index: entries.tolist()
            for index, entries in store.rows(np.array([7, 30_000]))
        }
    assert rows == {
        0: [(6, 1, -1.0), (8, 1, 1.0)],
        1: [(29_999, 1, -1.0), (30_001, 1, 1.0)],
    }
    assert mock_read.call_count == 2


def test_partial_aggregates_per_task_stay_bounded_with_many_user_buckets(
    spark, monkeypatch
):
    original_add_buckets = neighbours._add_buckets
    model_bytes = 60 * 59 * NEIGHBOUR_DTYPE.itemsize

    def add_buckets_with_memory_limit(batches):
        batches = list(batches)
        if sum(batch.nbytes for batch in batches) > 2 * model_bytes:
            raise MemoryError("a task got the rows of too many buckets")
        return original_add_buckets(iter(batches))

    monkeypatch.setattr(neighbours, "_add_buckets", add_buckets_with_memory_limit)
    ratings_df = spark.range(6000).selectExpr(
        "id DIV 60 user_id", "id % 60 movie_id", "3D rating"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        model = fit_neighbours(ratings_df)
    assert model.co_ratings.agg(F.sum(F.length("neighbours"))).first()[0] == model_bytes
