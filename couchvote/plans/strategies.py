"""Jobs that aggregate sparse, precomputed member predictions into top-N lists per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N
from couchvote.operators.strategies import (
    ADDITIVE_UTILITARIAN,
    AVERAGE,
    BORDA_COUNT,
    HIGHEST_FREQUENCY,
    LEAST_MISERY,
    MULTIPLICATIVE,
    STRATEGIES,
    with_borda_points,
    validate_strategies,
    select_fairness_picks,
    get_member_estimates,
    aggregate_estimates,
)
from couchvote.runtime import is_broadcastable, materialize
from couchvote.sources.inputs import Inputs


def load_member_estimates(inputs: Inputs, reread: bool = False) -> DataFrame:
    """Load the valid ``member_predictions`` rows with each user's group and member position.

    Set ``reread`` if the result is read more than once. It is then materialized, unless the
    members table can be broadcast, in which case recomputing the join needs no shuffle.
    """
    members = inputs.members()
    estimates = get_member_estimates(inputs.table("member_predictions"), members)
    return (
        materialize(estimates)
        if reread and not is_broadcastable(members)
        else estimates
    )


def aggregate_all_strategies(
    spark: SparkSession,
    data_dir: str,
    strategies: Sequence[str] = STRATEGIES,
    n: int = TOP_N,
) -> DataFrame:
    """Build each group's top-N list for all the given strategies in one run."""
    estimates = load_member_estimates(
        Inputs(spark, data_dir), BORDA_COUNT in validate_strategies(strategies)
    )
    return aggregate_estimates(estimates, strategies, n)


def strategy_average(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each group's top-N movies by mean estimate."""
    return aggregate_all_strategies(spark, data_dir, [AVERAGE], n).drop("strategy")


def strategy_additive_utilitarian(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by sum of estimates."""
    return aggregate_all_strategies(spark, data_dir, [ADDITIVE_UTILITARIAN], n).drop(
        "strategy"
    )


def strategy_multiplicative(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by product of estimates, scored as the log product."""
    return aggregate_all_strategies(spark, data_dir, [MULTIPLICATIVE], n).drop(
        "strategy"
    )


def strategy_least_misery(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by minimum estimate."""
    return aggregate_all_strategies(spark, data_dir, [LEAST_MISERY], n).drop("strategy")


def strategy_highest_frequency(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by prediction count, regardless of the predicted values."""
    lists = aggregate_all_strategies(spark, data_dir, [HIGHEST_FREQUENCY], n).drop(
        "strategy"
    )
    return lists.withColumn("score", F.col("score").cast("bigint"))


def strategy_borda_count(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top-N movies by Borda count (sum of per-member ranks)."""
    return aggregate_all_strategies(spark, data_dir, [BORDA_COUNT], n).drop("strategy")


def strategy_fairness(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return each member's top movie and user id, ranked by member position."""
    picks = select_fairness_picks(load_member_estimates(Inputs(spark, data_dir)), n)
    return picks.select("group_id", "rank", "user_id", "movie_id", "score")


def member_borda_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert estimates to per-member ranks (Borda points) to remove each member's rating bias."""
    points = with_borda_points(
        load_member_estimates(Inputs(spark, data_dir), reread=True)
    )
    return points.select("group_id", "user_id", "movie_id", "est", "points")
