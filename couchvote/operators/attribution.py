"""Attribute votes to the recommendations that preceded them, using an as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couchvote.defaults import ATTRIBUTION_WINDOW_SECONDS
from couchvote.functions.columns import integer_divide

_PAIR = ["group_id", "movie_id"]
_PICK = ["request_id", "rank"]


def attribute_votes(
    picks: DataFrame, votes: DataFrame, seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Add the count (``n_votes``) and ``mean_rating`` of the attributed votes to every pick.

    ``picks`` has ``request_id, rank, group_id, movie_id`` and ``requested_at`` in UTC, and is
    scanned twice. ``votes`` has ``group_id, movie_id, rating`` and ``rated_at`` in epoch seconds.
    A vote is attributed to the latest pick for the same group and movie made 0 to ``seconds``
    seconds before it, with ties broken by the higher ``request_id``.

    To avoid a many-to-many join, both inputs are pre-aggregated per second, then unioned and sorted
    within time buckets of ``seconds``. This bounds each window partition, even for a hot group.
    """
    if seconds < 1:
        raise ValueError(
            f"votes must be credited for at least one second, not {seconds}"
        )
    requested_at_seconds = F.expr(
        "CAST(requested_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6))"
    )
    period = integer_divide(F.col("second"), seconds)
    latest_picks = (
        picks.groupBy(
            *_PAIR, F.ceil(requested_at_seconds).cast("bigint").alias("second")
        )
        .agg(
            F.max(F.struct(requested_at_seconds.alias("made_at"), *_PICK)).alias("pick")
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
    )
    vote_totals = (
        votes.groupBy(*_PAIR, F.col("rated_at").alias("second"))
        .agg(F.count("*").alias("n_votes"), F.sum("rating").alias("stars"))
        .withColumn("period", period)
    )
    as_of_window = Window.partitionBy(*_PAIR, "period").orderBy(
        "second", F.isnull("pick")
    )
    attributed_votes = (
        latest_picks.unionByName(vote_totals, allowMissingColumns=True)
        .withColumn("pick", F.last("pick", ignorenulls=True).over(as_of_window))
        .filter(f"n_votes > 0 AND second <= pick.made_at + {seconds}")
        .groupBy(*(F.col("pick")[name].alias(name) for name in _PICK))
        .agg(
            F.sum("n_votes").alias("n_votes"),
            F.expr("sum(stars) / sum(n_votes) AS mean_rating"),
        )
    )
    return picks.join(attributed_votes, _PICK, "left").fillna(0, "n_votes")
