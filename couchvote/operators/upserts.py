"""Deduplication by key and upserts for ratings, the catalogue and the group mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.operators.ranking import top_n

# Keep the latest rating per user and movie, treating a null timestamp as the earliest.
# Ties go to the higher rating.
RATING_KEY = ("user_id", "movie_id")
RATING_PRECEDENCE = ("rated_at", "rating")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie."""
    order_by = [F.desc_nulls_last(name) for name in RATING_PRECEDENCE]
    return top_n(ratings, RATING_KEY, order_by, 1).drop("rank")


def latest_rating_agg() -> Column:
    """Return an aggregate expression for the latest ``(rated_at, rating)`` struct."""
    return F.max(F.struct(*RATING_PRECEDENCE))


def _get_last_line_per_key(lines: DataFrame, key: str) -> DataFrame:
    return top_n(lines, [key], [F.desc("line_id")], 1)


def get_catalog_changes(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each movie's last accepted line, marked as ``inserted`` or ``updated``."""
    existing = movies.select("movie_id", F.lit("updated").alias("change_kind"))
    return (
        _get_last_line_per_key(lines, "movie_id")
        .select("movie_id", "title", "genres")
        .join(existing, "movie_id", "left")
        .fillna({"change_kind": "inserted"})
    )


def upsert_mapping(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert each user's last accepted line into the mapping, leaving one group per user."""
    existing = members.select("user_id", F.col("group_id").alias("previous_group_id"))
    updates = _get_last_line_per_key(lines, "user_id").select("user_id", "group_id")
    old_group = F.col("previous_group_id")
    new_group = F.coalesce("group_id", old_group)
    change_kind = (
        F.when(old_group.isNull(), "added")
        .when(old_group != new_group, "moved")
        .otherwise("kept")
    )
    return existing.join(updates, "user_id", "full").select(
        "user_id",
        new_group.alias("group_id"),
        old_group,
        change_kind.alias("change_kind"),
    )
