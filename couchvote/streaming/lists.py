"""Streaming jobs that maintain top-N lists from predictions and serve recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N
from couchvote.operators.skew import deduplicate_stream
from couchvote.operators.strategies import (
    ADDITIVE_UTILITARIAN,
    AVERAGE,
    LEAST_MISERY,
    top_n_per_strategy,
    get_member_estimates,
    strategy_score,
)
from couchvote.serving.recommender import Recommender
from couchvote.serving.requests import (
    answer_group_requests,
    validate_group_requests,
    refused,
)
from couchvote.sources.stored import KeyedTable, StoredTable
from couchvote.streaming.job import StreamJob


class LiveTopLists(StreamJob):
    """Maintains each group's top-N lists for the strategies that can be aggregated incrementally.

    Scores can decrease, so they are stored for all movies. A group's lists are stored in a single
    row, which is upserted whenever a micro-batch contains a prediction for that group.
    """

    strategies = (AVERAGE, ADDITIVE_UTILITARIAN, LEAST_MISERY)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        n: int = TOP_N,
        like: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        score_keys = ["group_id", "movie_id"]
        self.table = KeyedTable(
            spark, f"{folder}/scores", score_keys, cluster_by="group_id"
        )
        self.lists = KeyedTable(spark, f"{folder}/lists", ["group_id"])
        self.members, self.n, self.like = members, n, like

    def changes(self, stream_df: DataFrame) -> DataFrame:
        estimates = get_member_estimates(stream_df, self.members, self.like)
        return estimates.groupBy("group_id", "movie_id").agg(
            *map(strategy_score, self.strategies)
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.table.add(batch_df, label)
        scores_df = self.table.read(
            self.table.changes(label).select("group_id").distinct()
        )
        top_n_df = top_n_per_strategy(scores_df, self.strategies, self.n)
        entry = F.struct("strategy", "rank", "movie_id", "score")
        lists_df = top_n_df.groupBy("group_id").agg(
            F.collect_list(entry).alias("entries")
        )
        self.lists.add(lists_df, label)

    def result(self) -> DataFrame:
        return self.lists.read().select("group_id", F.inline("entries"))


class GroupRequestHandler(StreamJob):
    """Serves each group request once and records every request with its validation result."""

    def __init__(
        self, spark: SparkSession, folder: str, ranker: Recommender, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/requests")
        self.answers = StoredTable(spark, f"{folder}/answers")
        self.ranker, self.movies = ranker, movies

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(validate_group_requests(stream_df), ["request_id"])

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.table.add(batch_df, label)
        responses_df = answer_group_requests(
            self.table.changes(label), self.ranker, self.movies
        )
        self.answers.add(responses_df, label)

    def result(self) -> DataFrame:
        return self.answers.read()

    def refused(self) -> DataFrame:
        """Return the rejected requests, each with its ``reason``."""
        return refused(self.table.read())
