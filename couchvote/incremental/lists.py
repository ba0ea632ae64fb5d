"""Persisted group recommendations, refreshed to exclude movies that members have seen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize
from couchvote.serving.recommender import Recommender
from couchvote.sources.stored import KeyedTable

_GROUP_MOVIE_KEY = ["group_id", "movie_id"]
_FIRST = "first"


class UnseenRecommendations:
    """Maintains the top-N unseen movies for each group.

    Each list is stored as one row, so an upsert leaves no stale entries even if the new list is
    empty. ``seen_df`` must always contain every ``group_id, movie_id`` pair seen so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        recommender: Recommender,
        n: int = TOP_N,
    ):
        self.table = KeyedTable(spark, f"{base_dir}/lists", ["group_id"])
        self.ranker = recommender
        self.n = n

    def create(self, groups_df: DataFrame, seen_df: DataFrame) -> None:
        """Write the initial lists if the table does not exist yet."""
        if not self.table.exists():
            entries_df = self.ranker.best_movies(groups_df, self.n, seen_df)
            self.table.add(
                _collect_entries_by_group(
                    entries_df.withColumn("previous_rank", F.col("rank"))
                ),
                _FIRST,
            )

    def refresh(self, seen_df: DataFrame, newly_seen_df: DataFrame) -> int:
        """Recompute the lists that contain a newly seen movie and return how many were updated."""
        matched_df = self.read().join(
            newly_seen_df.distinct(), _GROUP_MOVIE_KEY, "left_semi"
        )
        stale_groups_df = materialize(matched_df.select("group_id").distinct())
        n_stale = stale_groups_df.count()
        if n_stale:
            stale_seen_df = skew_aware_join(
                seen_df, stale_groups_df, "group_id", "left_semi"
            )
            entries_df = self.ranker.best_movies(stale_groups_df, self.n, stale_seen_df)
            initial_df = self.table.changes(_FIRST).select(
                "group_id", F.inline("entries")
            )
            lists_df = _collect_entries_by_group(
                entries_df.join(
                    initial_df.select(*_GROUP_MOVIE_KEY, "previous_rank"),
                    _GROUP_MOVIE_KEY,
                    "left",
                )
            )
            self.table.add(stale_groups_df.join(lists_df, "group_id", "left"))
        return n_stale

    def read(self) -> DataFrame:
        """Return ``group_id, rank, movie_id, score`` and ``previous_rank`` (the initial rank)."""
        return self.table.read().select("group_id", F.inline("entries"))


def _collect_entries_by_group(entries_df: DataFrame) -> DataFrame:
    entry = F.struct("rank", "movie_id", "score", "previous_rank")
    return entries_df.groupBy("group_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
