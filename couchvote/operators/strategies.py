"""Seven strategies for aggregating members' estimates into one ranked list per group.

These operators take estimates as rows, and a missing row is ignored, not treated as zero. On sparse
input, sums, products, counts and Borda points therefore favour movies that were estimated for
many members, while one high estimate can put a movie first under ``average`` and ``least_misery``.

A product of estimates can overflow at about 440 members, so ``multiplicative`` uses a sum of
logarithms, rounded so that equal products tie regardless of summation order.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.defaults import TOP_N, SCORE_DECIMALS
from couchvote.functions.columns import is_in_rating_scale
from couchvote.operators.ranking import order_by_score_desc, with_fractional_rank, top_n
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import get_task_count

AVERAGE = "average"
ADDITIVE_UTILITARIAN = "additive_utilitarian"
MULTIPLICATIVE = "multiplicative"
LEAST_MISERY = "least_misery"
HIGHEST_FREQUENCY = "highest_frequency"
BORDA_COUNT = "borda_count"
FAIRNESS = "fairness"

STRATEGIES = (
    AVERAGE,
    ADDITIVE_UTILITARIAN,
    MULTIPLICATIVE,
    LEAST_MISERY,
    HIGHEST_FREQUENCY,
    BORDA_COUNT,
    FAIRNESS,
)


def validate_strategies(strategies: str | Iterable[str]) -> list[str]:
    """Return the names as a deduplicated list; raise ``ValueError`` on empty or unknown input."""
    names = (
        [strategies] if isinstance(strategies, str) else list(dict.fromkeys(strategies))
    )
    unknown = [name for name in names if name not in STRATEGIES]
    if unknown or not names:
        message = f"unknown strategy {unknown[0]!r}" if unknown else "no strategy given"
        raise ValueError(f"{message}; choose from {', '.join(STRATEGIES)}")
    return names


def strategy_score(strategy: str) -> Column:
    """Return the aggregate expression that scores a movie for a group. Not defined for fairness."""
    aggregations = {
        AVERAGE: lambda: F.avg("est"),
        ADDITIVE_UTILITARIAN: lambda: F.sum("est"),
        MULTIPLICATIVE: lambda: F.round(F.sum(F.log("est")), SCORE_DECIMALS),
        LEAST_MISERY: lambda: F.min("est"),
        HIGHEST_FREQUENCY: lambda: F.count("*").cast("double"),
        BORDA_COUNT: lambda: F.sum("points"),
    }
    return aggregations[strategy]().alias(strategy)


def get_member_estimates(
    predictions: DataFrame, members: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join the predictions whose ``est`` is within the rating scale to group members."""
    return skew_aware_join(
        predictions.filter(is_in_rating_scale("est")), members, "user_id", like=like
    )


def with_borda_points(estimates: DataFrame, key: str = "group_id") -> DataFrame:
    """Add ``points``: the row's rank among its member's estimates, where 1 is the lowest.

    Points are not normalised, so a member with more rows has more weight.
    """
    return with_fractional_rank(estimates, [key, "user_id"], "est", "points")


def get_first_members(
    members: DataFrame, n: int | Column, key: str = "group_id"
) -> DataFrame:
    """Return the first ``n`` members of each group, with their 1-based position as ``rank``."""
    return top_n(members, [key], ["member_pos", "user_id"], n)


def select_fairness_picks(
    estimates: DataFrame, n: int | Column = TOP_N, key: str = "group_id"
) -> DataFrame:
    """Return the top row for each of a group's first ``n`` members, with ``rank`` and ``score``.

    Each member gets one pick. Picks are not deduplicated, so a movie can be listed more than once.
    """
    top_picks = top_n(estimates, [key, "user_id"], order_by_score_desc("est"), 1).drop(
        "rank"
    )
    return get_first_members(top_picks, n, key).withColumnRenamed("est", "score")


def top_n_per_strategy(
    scores: DataFrame, strategies: Sequence[str], n: int | Column, key: str = "group_id"
) -> DataFrame:
    """Unpivot the strategy score columns and return the top ``n`` movies per group and strategy."""
    id_cols = [name for name in scores.columns if name not in strategies]
    if len(strategies) > 1:
        # Repartition before unpivoting to shuffle each row once instead of once per strategy.
        # A group has at most one row per movie, which bounds its size.
        scores = scores.repartition(get_task_count(scores.sparkSession), key)
    unpivoted = scores.unpivot(id_cols, list(strategies), "strategy", "score")
    ranked = top_n(unpivoted, [key, "strategy"], order_by_score_desc(), n)
    return ranked.select(key, "strategy", "rank", "movie_id", "score")


def aggregate_estimates(
    estimates: DataFrame,
    strategies: str | Iterable[str] = STRATEGIES,
    n: int = TOP_N,
    key: str = "group_id",
) -> DataFrame:
    """Return a ranked list per group and strategy as ``key, strategy, rank, movie_id, score``.

    ``estimates`` has ``key, user_id, movie_id, est`` and, for fairness, ``member_pos``. All
    strategies except fairness share one aggregation. ``highest_frequency`` counts rows and ignores
    ``est``, so it is only informative when estimates are sparse.
    """
    names = validate_strategies(strategies)
    scored_strategies = [name for name in names if name != FAIRNESS]
    ranked_lists = []
    if scored_strategies:
        df = (
            with_borda_points(estimates, key)
            if BORDA_COUNT in scored_strategies
            else estimates
        )
        scores = df.groupBy(key, "movie_id").agg(
            *map(strategy_score, scored_strategies)
        )
        ranked_lists.append(top_n_per_strategy(scores, scored_strategies, n, key))
    if FAIRNESS in names:
        picks = select_fairness_picks(estimates, n, key).withColumn(
            "strategy", F.lit(FAIRNESS)
        )
        ranked_lists.append(picks.select(key, "strategy", "rank", "movie_id", "score"))
    return reduce(DataFrame.unionByName, ranked_lists)
