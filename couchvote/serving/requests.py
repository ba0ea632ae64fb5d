"""Validate and serve recommendation requests.

Validation adds a ``reason`` column that holds the rejection reason, or null for a valid request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.operators.catalog import with_titles
from couchvote.operators.strategies import STRATEGIES
from couchvote.serving.recommender import Recommender


def _violates(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def validate_member_requests(requests: DataFrame) -> DataFrame:
    """Validate and deduplicate member requests, dropping null and duplicate ``user_ids``."""
    reason = (
        F.when(_violates(F.col("strategy").isin(*STRATEGIES)), "unknown_strategy")
        .when(_violates(F.size("user_ids") > 0), "no_members")
        .when(_violates(F.col("n_items") > 0), "bad_list_length")
    )
    user_ids = F.array_distinct(F.array_compact("user_ids")).alias("user_ids")
    return (
        requests.filter(F.col("model_name") == "member")
        .select("request_id", user_ids, "strategy", "n_items")
        .distinct()
        .withColumn("reason", reason)
    )


def validate_group_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Validate group requests, keeping ``passthrough_cols``. Retries are not deduplicated."""
    reason = F.when(F.col("group_id").isNull(), "missing_group").when(
        _violates(F.col("n_items") > 0), "bad_list_length"
    )
    group_requests = requests.filter(F.col("model_name") == "group")
    return group_requests.select(
        "request_id", "group_id", "n_items", *passthrough_cols, reason.alias("reason")
    )


def refused(requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return requests.filter(F.col("reason").isNotNull())


def answer_member_requests(
    requests: DataFrame, recommender: Recommender, movies: DataFrame
) -> DataFrame:
    """Return ``request_id, rank, movie_id, title, score`` for validated member requests.

    Each request uses its own strategy and list length.
    """
    members = requests.filter(F.col("reason").isNull()).select(
        "request_id",
        "strategy",
        "n_items",
        F.posexplode("user_ids").alias("member_pos", "user_id"),
    )
    recommendations = recommender.group_lists(
        members, STRATEGIES, F.col("n_items"), key="request_id"
    )
    return with_titles(recommendations.drop("strategy"), movies)


def answer_group_requests(
    requests: DataFrame, recommender: Recommender, movies: DataFrame
) -> DataFrame:
    """Return ``request_id, rank, group_id, movie_id, title, score`` for validated group requests.

    ``requests`` must already be deduplicated.
    """
    valid_requests = requests.filter(F.col("reason").isNull()).drop("reason")
    recommendations = recommender.best_movies(valid_requests, F.col("n_items"))
    return with_titles(
        recommendations.select("request_id", "rank", "group_id", "movie_id", "score"),
        movies,
    )
