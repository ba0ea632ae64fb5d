"""Exact top-N recommendations from a factor model, pruning movies that cannot qualify.

Each block of candidates is searched through its ``MovieIndex``. A sharded group cannot compute its
threshold within a single task, so it takes three phases (Cao and Wang, 2004): one shard selects its
top movies; all members score only those, giving a lower bound (``floor``) on the final top-N
scores; and each shard then emits only the movies that all its members estimate at or above it.

Pruning pays off from around 100,000 movies. For smaller catalogues, dense matrix multiplication
is faster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N
from couchvote.functions.matrices import to_vector
from couchvote.models.factor_model import FactorModel
from couchvote.operators.ranking import order_by_score_desc, validate_list_length, top_n
from couchvote.operators.skew import skew_aware_join
from couchvote.operators.strategies import LEAST_MISERY
from couchvote.runtime import materialize
from couchvote.serving.index import ROUNDING_TOLERANCE, MovieIndex
from couchvote.serving.kernels import get_member_matrices
from couchvote.serving.recommender import MatrixRecommender

_CANDIDATES_PER_RANK = 16


class SearchResult(NamedTuple):
    """Top-N lists (``rank, movie_id, score``) and the ``n_estimates`` computed for each list."""

    lists: DataFrame
    effort: DataFrame


def _search_rows(batch: pa.RecordBatch, index: MovieIndex) -> Iterator[tuple]:
    """Yield each row's top ``n_items`` movies scoring at least ``floor`` and its estimate count."""
    limits = (to_vector(batch[name]) for name in ("n_items", "floor"))
    columns, scores, n_estimates = zip(
        *map(index.search, get_member_matrices(batch), *limits)
    )
    offsets = np.cumsum([0, *map(len, columns)], dtype=np.int32)
    fields = {
        "movie_id": index.block.ids[np.concatenate(columns)],
        "score": np.concatenate(scores),
    }
    top_movies = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    yield np.arange(len(batch)), top_movies, n_estimates


class PrunedRecommender(MatrixRecommender):
    """Recommender with pruned top-N search. Results match exhaustive scoring, including ties."""

    def __init__(self, model: FactorModel, candidates: DataFrame):
        super().__init__(model, candidates.select("movie_id"))

    def search_best_movies(self, subjects: DataFrame, n: int = TOP_N) -> SearchResult:
        """Return the top ``n`` movies for each of the distinct users or groups the model scores."""
        validate_list_length(n)
        key = self.model.subject
        vectors_df = self._with_vectors(subjects.select(key), [key])
        singletons = vectors_df.select(
            key, F.array("vector").alias("vectors"), F.lit(1).alias("n_members")
        )
        results = self._search(
            singletons.withColumns({"n_items": F.lit(n), "floor": F.lit(-np.inf)}), key
        )
        lists = top_n(
            results.select(key, F.inline("picks")), [key], order_by_score_desc(), n
        )
        return SearchResult(
            lists.select(key, "rank", "movie_id", "score"),
            _count_estimates(results, key),
        )

    def search_least_misery(self, members: DataFrame, n: int = TOP_N) -> SearchResult:
        """Return each group's top ``n`` by minimum estimate over its ``group_id, user_id`` rows."""
        validate_list_length(n)
        key = "group_id"
        members = members.select("group_id", "user_id")
        sharded = materialize(self._sharded(members, key))
        thresholds, threshold_costs = self._floors(sharded.filter("NOT is_whole"), n)

        shards = skew_aware_join(
            self._packed(sharded, key, members), thresholds, key, "left", like=members
        )
        n_items = F.when(F.col("is_whole"), n).otherwise(self.tiles.n_candidates)
        results = self._search(
            shards.withColumn("n_items", n_items).fillna(-np.inf, "floor"), key
        )
        merged_scores = (
            results.select(key, "n_members", F.inline("picks"))
            .groupBy(key, "movie_id")
            .agg(F.min("score").alias("score"), F.sum("n_members").alias("n_members"))
        )
        # A movie missing from any shard's results scores below the threshold, so drop it.
        complete_scores = skew_aware_join(
            merged_scores, thresholds, key, "left", like=members
        ).filter("group_size IS NULL OR group_size = n_members")
        lists = top_n(complete_scores, [key], order_by_score_desc(), n).select(
            key, "rank", "movie_id", "score"
        )
        return SearchResult(
            lists,
            _count_estimates(
                results.select(threshold_costs.columns).union(threshold_costs), key
            ),
        )

    def _floors(self, sharded: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
        """Return ``group_id, group_size, floor`` per sharded group, and the estimate counts."""
        key = "group_id"
        members = sharded.select("group_id", "user_id")
        groups = sharded.groupBy(key).agg(
            F.min("shard").alias("shard"), F.count("*").alias("size")
        )
        first_shards = skew_aware_join(
            sharded, groups.select(key, "shard"), [key, "shard"], "left_semi"
        )
        shortlist_size = _CANDIDATES_PER_RANK * n
        limits = {"n_items": F.lit(shortlist_size), "floor": F.lit(-np.inf)}
        packed = self._packed(first_shards, key, members).withColumns(limits)
        results = materialize(self._search(packed, key))
        shortlist = top_n(
            results.select(key, F.inline("picks")),
            [key],
            order_by_score_desc(),
            shortlist_size,
        )
        scores = self.group_scores(
            members, shortlist.select(key, "movie_id"), [LEAST_MISERY]
        )
        top_scores = top_n(scores, [key], order_by_score_desc(), n).groupBy(key)
        thresholds = materialize(
            top_scores.agg(F.min("score").alias("floor")).join(groups, key)
        )
        n_rescored = min(shortlist_size, self.tiles.n_candidates)
        rescoring_costs = thresholds.selectExpr(
            key, f"{n_rescored} * size AS n_estimates"
        )
        costs = rescoring_costs.union(results.select(rescoring_costs.columns))
        return (
            thresholds.selectExpr(
                key, "size AS group_size", f"floor - {ROUNDING_TOLERANCE} AS floor"
            ),
            costs,
        )

    def _search(self, df: DataFrame, key: str) -> DataFrame:
        output_schema = (
            "picks array<struct<movie_id: bigint, score: double>>, n_estimates bigint"
        )
        return self.tiles.sweep(
            df, _search_rows, [key, "n_members"], output_schema, prepare=MovieIndex
        )


def _count_estimates(results: DataFrame, key: str) -> DataFrame:
    return results.groupBy(key).agg(F.sum("n_estimates").alias("n_estimates"))
