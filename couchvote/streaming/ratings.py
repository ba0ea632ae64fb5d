"""Streaming jobs that consume ratings.

Spark cannot measure a stream's key distribution before joining it. Jobs that join therefore accept
``like``, a DataFrame of historical rows used to detect hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import LIKE_THRESHOLD
from couchvote.functions.columns import (
    is_liked,
    is_valid_rating,
    mean_squared_error,
    integer_divide,
)
from couchvote.models.factor_model import FactorModel
from couchvote.operators.skew import deduplicate_stream, skew_aware_join
from couchvote.operators.upserts import RATING_KEY, latest_rating_agg
from couchvote.sources.stored import KeyedTable, StoredTable
from couchvote.streaming.job import StreamJob

_SECONDS_PER_DAY = 86_400


class LatestRatings(StreamJob):
    """Maintains the latest rating and the valid row count for each user-movie pair."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/latest_ratings", RATING_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_valid_rating())
            .groupBy(*RATING_KEY)
            .agg(latest_rating_agg().alias("vote"), F.count("*").alias("n_rows"))
            .select(*RATING_KEY, "vote.rating", "vote.rated_at", "n_rows")
        )


class LiveProfiles(StreamJob):
    """Maintains each group's mean rating per movie, deduplicating redelivered ratings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        like: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/profiles", ["group_id", "movie_id"])
        self.members, self.like = members, like

    def changes(self, stream_df: DataFrame) -> DataFrame:
        ratings_df = stream_df.filter(is_valid_rating()).select(
            *RATING_KEY, "rating", "rated_at"
        )
        return (
            skew_aware_join(
                deduplicate_stream(ratings_df), self.members, "user_id", like=self.like
            )
            .groupBy("group_id", "movie_id")
            .agg(F.avg("rating").alias("rating"), F.count("*").alias("n_votes"))
        )


class MovieAlerts(StreamJob):
    """Emits one alert per group and movie once two distinct members have liked the movie."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        threshold: float = LIKE_THRESHOLD,
        like: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/announcements")
        self.members = members
        self.threshold = threshold
        self.like = like

    def changes(self, stream_df: DataFrame) -> DataFrame:
        likes_df = stream_df.filter(is_valid_rating() & is_liked(self.threshold))
        # Comparing the min and max ID detects a second user with only two state values per key.
        has_multiple_users = F.min("user_id") < F.max("user_id")
        return (
            skew_aware_join(likes_df, self.members, "user_id", like=self.like)
            .groupBy("group_id", "movie_id")
            .agg(has_multiple_users.alias("has_two_fans"))
            .filter("has_two_fans")
            # A new key puts deduplication in its own stage, as the RocksDB state store requires.
            .select(F.struct("group_id", "movie_id").alias("alert"))
            .dropDuplicates()
            .select("alert.*")
        )


class DailyModelError(StreamJob):
    """Tracks a model's MSE and cold starts per rating day. Null timestamps map to day -1."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        like: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/daily_error", ["day_no"])
        self.model, self.like = model, like

    def changes(self, stream_df: DataFrame) -> DataFrame:
        rated_at = F.col("rated_at")
        day = integer_divide(rated_at, _SECONDS_PER_DAY) - (
            rated_at % _SECONDS_PER_DAY < 0
        ).cast("int")
        return (
            self.model.transform(stream_df.filter(is_valid_rating()), self.like)
            .groupBy(F.coalesce(day, F.lit(-1)).alias("day_no"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(~(F.col("user_known") & F.col("movie_known"))).alias(
                    "n_cold"
                ),
                mean_squared_error().alias("mse"),
            )
        )
