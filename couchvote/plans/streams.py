"""Streaming jobs that process all available files of a table and return the stored result.

Reruns with the same ``output`` are incremental and read only new files. To run a job
continuously, call ``start`` on its class in ``couchvote.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from couchvote.defaults import LIKE_THRESHOLD, TOP_N
from couchvote.runtime import resolve_output_dir
from couchvote.serving.recommender import create_recommender
from couchvote.sources.inputs import Inputs
from couchvote.streaming.ingestion import RatingsLoader
from couchvote.streaming.lists import GroupRequestHandler, LiveTopLists
from couchvote.streaming.ratings import (
    DailyModelError,
    LatestRatings,
    LiveProfiles,
    MovieAlerts,
)


def stream_ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each ratings CSV line exactly once and return a load report per file."""
    job = RatingsLoader(spark, resolve_output_dir(spark, output))
    return job.catch_up(Inputs(spark, data_dir).stream("csv_lines"))


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late-arriving data."""
    job = LatestRatings(spark, resolve_output_dir(spark, output))
    return job.catch_up(Inputs(spark, data_dir).stream("rating_updates"))


def stream_group_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the mean rating per group and movie, deduplicating redelivered ratings."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = LiveProfiles(
        spark, output_dir, inputs.members(), like=inputs.table("rating_updates")
    )
    return job.catch_up(inputs.stream("rating_updates"))


def stream_relevant_movie_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Emit one alert per group and movie once two members rate it at or above ``threshold``."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = MovieAlerts(
        spark, output_dir, inputs.members(), threshold, like=inputs.table("ratings")
    )
    return job.catch_up(inputs.stream("ratings"))


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the member model's daily error and cold-start count on incoming ratings."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = DailyModelError(
        spark, output_dir, inputs.model("member"), inputs.table("rating_updates")
    )
    return job.catch_up(inputs.stream("rating_updates"))


def stream_group_top_lists(
    spark: SparkSession, data_dir: str, output: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Maintain each group's top-N lists by mean, sum and minimum as predictions arrive."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    job = LiveTopLists(
        spark, output_dir, inputs.members(), n, like=inputs.table("member_predictions")
    )
    return job.catch_up(inputs.stream("member_predictions"))


def stream_group_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each incoming group request exactly once with group model recommendations."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    recommender = create_recommender(inputs.model("group"), inputs.candidates())
    job = GroupRequestHandler(spark, output_dir, recommender, inputs.table("movies"))
    return job.catch_up(inputs.stream("rec_requests"))
