"""Evaluate predictions and recommendation lists against ground-truth ratings.

Precision always divides by ``k``, even for shorter lists, and duplicate movies in a list count
once. Recommendation lists have the schema ``group_id, strategy, rank, movie_id``.
"""

from collections.abc import Sequence
from itertools import accumulate, combinations, product
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couchvote.defaults import (
    GROUP_LIKE_THRESHOLD,
    LIKE_THRESHOLD,
    TOP_N,
    MIN_LIKES,
    SEED,
)
from couchvote.functions.columns import is_liked, mean_squared_error
from couchvote.functions.matrices import to_vector
from couchvote.operators.ranking import order_by_score_desc
from couchvote.operators.strategies import STRATEGIES
from couchvote.runtime import create_literal_df


def _group_count(members: DataFrame) -> Column:
    return members.agg(F.count_distinct("group_id")).scalar()


def _with_all_strategies(metrics: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Return a row for every strategy, with nulls for those that have no metrics."""
    all_strategies = create_literal_df(
        metrics.sparkSession, zip(strategies), "strategy string"
    )
    return all_strategies.join(metrics, "strategy", "left")


def relevant_movies(
    ratings: DataFrame, threshold: float = LIKE_THRESHOLD, min_ratings: int = MIN_LIKES
) -> DataFrame:
    """Return ``group_id, movie_id, n_liked`` where at least ``min_ratings`` meet the threshold.

    Ratings below the threshold are ignored and do not count against the movie.
    """
    liked = ratings.filter(is_liked(threshold)).groupBy("group_id", "movie_id")
    return liked.agg(F.count("*").alias("n_liked")).filter(
        F.col("n_liked") >= min_ratings
    )


def find_hits(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return each relevant movie's best rank in each list, with the columns of ``relevant``."""
    entries = recs.select("group_id", "strategy", "movie_id", "rank")
    hits = entries.join(relevant, ["group_id", "movie_id"])
    return hits.groupBy("strategy", *relevant.columns).agg(F.min("rank").alias("rank"))


def strategy_precision(
    recs: DataFrame,
    relevant: DataFrame,
    members: DataFrame,
    k: int = TOP_N,
    strategies: Sequence[str] = STRATEGIES,
) -> DataFrame:
    """Compute mean precision@k per strategy over all groups; a group without a list scores 0."""
    hit_counts = (
        find_hits(recs, relevant).groupBy("strategy").agg(F.count("*").alias("hits"))
    )
    return (
        _with_all_strategies(hit_counts, strategies)
        .fillna({"hits": 0})
        .withColumn("n_groups", _group_count(members))
        .withColumn("precision_at_k", F.try_divide("hits", k * F.col("n_groups")))
    )


def hits_per_group(
    recs: DataFrame,
    relevant: DataFrame,
    members: DataFrame,
    k: int = TOP_N,
    strategies: Sequence[str] = STRATEGIES,
) -> DataFrame:
    """Return the relevant movies each strategy recommended to each group in ``members``."""
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("n_members"))
    relevant_counts = relevant.groupBy("group_id").agg(F.count("*").alias("n_relevant"))
    hits = (
        recs.join(relevant, ["group_id", "movie_id"], "left_semi")
        .groupBy("group_id", "strategy")
        .agg(F.sort_array(F.collect_set("movie_id")).alias("hit_movies"))
    )
    hit_movies = F.coalesce("hit_movies", F.array().cast("array<bigint>"))
    return (
        group_sizes.join(relevant_counts, "group_id", "left")
        .withColumn("strategy", F.explode(F.lit(list(strategies))))
        .join(hits, ["group_id", "strategy"], "left")
        .select(
            "group_id",
            "strategy",
            "n_members",
            F.coalesce("n_relevant", F.lit(0)).alias("n_relevant"),
            hit_movies.alias("hit_movies"),
            (F.size(hit_movies) / k).alias("precision_at_k"),
        )
    )


def precision_sweep(
    recs: DataFrame,
    ratings: DataFrame,
    members: DataFrame,
    k_values: Sequence[int],
    thresholds: Sequence[float],
    min_ratings_values: Sequence[int],
    strategies: Sequence[str] = STRATEGIES,
) -> DataFrame:
    """Compute precision@k for every strategy, ``k``, threshold and minimum number of likes.

    The lists in ``recs`` must be as long as the largest ``k``. They are first aggregated into a
    histogram of rank and likes, so the size of the parameter grid does not multiply the data.
    """
    like_counts = [
        F.least(F.count_if(is_liked(t)), F.lit(max(min_ratings_values)))
        for t in thresholds
    ]
    liked = ratings.groupBy("group_id", "movie_id").agg(
        F.array(*like_counts).alias("likes")
    )
    histogram = find_hits(recs, liked).groupBy("strategy", "rank", "likes").count()
    param_grid = create_literal_df(
        recs.sparkSession,
        [
            (strategy, k, index, threshold, min_ratings)
            for strategy, k, (index, threshold), min_ratings in product(
                strategies, k_values, enumerate(thresholds), min_ratings_values
            )
        ],
        "strategy string, k int, index int, threshold double, min_ratings int",
    )
    is_relevant = F.get("likes", "index") >= F.col("min_ratings")
    n_hits = F.sum(
        F.when(is_relevant & (F.col("rank") <= F.col("k")), F.col("count")).otherwise(0)
    )
    return (
        param_grid.join(histogram, "strategy", "left")
        .groupBy("strategy", "k", "threshold", "min_ratings")
        .agg(n_hits.alias("hits"))
        .withColumn(
            "precision_at_k", F.try_divide("hits", F.col("k") * _group_count(members))
        )
    )


def compute_ranking_metrics(
    recs: DataFrame,
    relevant: DataFrame,
    k: int = TOP_N,
    strategies: Sequence[str] = STRATEGIES,
) -> DataFrame:
    """Average ``recall``, ``mrr`` and ``ndcg`` per strategy over groups with a relevant movie."""
    relevant_counts = relevant.groupBy("group_id").agg(F.count("*").alias("n_relevant"))
    hit_stats = (
        find_hits(recs, relevant)
        .groupBy("group_id", "strategy")
        .agg(
            F.count("*").alias("n_hits"),
            F.min("rank").alias("first_hit"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
    )
    ideal_dcgs = F.lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    ideal_dcg = F.element_at(ideal_dcgs, F.least("n_relevant", F.lit(k)).cast("int"))
    metrics = {
        "recall": F.col("n_hits") / F.col("n_relevant"),
        "mrr": 1 / F.col("first_hit"),
        "ndcg": F.col("gain") / ideal_dcg,
    }
    metric_sums = (
        hit_stats.join(relevant_counts, "group_id")
        .groupBy("strategy")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    return (
        _with_all_strategies(metric_sums, strategies)
        .fillna(0.0)
        .withColumn("n_groups", _group_count(relevant))
        .select(
            "strategy",
            "n_groups",
            *(F.try_divide(m, "n_groups").alias(m) for m in metrics),
        )
    )


def compute_list_overlap(
    recs: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Compute list similarity for each pair of strategies, over the groups that have lists."""
    pairs = list(combinations(sorted(strategies), 2))
    entry = F.struct("rank", "movie_id")
    pivoted = recs.groupBy("group_id").agg(
        *(
            F.sort_array(F.collect_list(F.when(F.col("strategy") == name, entry)))
            .getField("movie_id")
            .alias(name)
            for name in strategies
        )
    )
    lists_by_strategy = F.map_from_arrays(F.lit(list(strategies)), F.array(*strategies))
    pair_structs = F.array(
        *(
            F.struct(F.lit(a).alias("strategy_a"), F.lit(b).alias("strategy_b"))
            for a, b in pairs
        )
    )
    list_a = F.col("lists")[F.col("strategy_a")]
    list_b = F.col("lists")[F.col("strategy_b")]
    jaccard = F.size(F.array_intersect(list_a, list_b)) / F.size(
        F.array_union(list_a, list_b)
    )
    metrics = (
        pivoted.select(lists_by_strategy.alias("lists"))
        .select("lists", F.inline(pair_structs))
        .groupBy("strategy_a", "strategy_b")
        .agg(
            F.count("*").alias("n_groups"),
            F.avg(jaccard).alias("mean_jaccard"),
            F.count_if(F.get(list_a, 0) == F.get(list_b, 0)).alias("n_same_first"),
        )
    )
    all_pairs = create_literal_df(
        recs.sparkSession, pairs, "strategy_a string, strategy_b string"
    )
    pair_metrics = all_pairs.join(metrics, all_pairs.columns, "left")
    return pair_metrics.fillna(0, ["n_groups", "n_same_first"])


def add_list_agreement(
    groups: DataFrame, recs: DataFrame, other_recs: DataFrame
) -> DataFrame:
    """Add how many movies each group's two lists share and whether their top movies match."""
    other_ranks = other_recs.select(
        "group_id", "movie_id", F.col("rank").alias("other_rank")
    )
    is_first_in_both = (F.col("rank") == 1) & (F.col("other_rank") == 1)
    overlap = (
        recs.join(other_ranks, ["group_id", "movie_id"])
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_shared"),
            F.bool_or(is_first_in_both).alias("same_first"),
        )
    )
    return groups.join(overlap, "group_id", "left").fillna(
        {"n_shared": 0, "same_first": False}
    )


def bootstrap_precision_intervals(
    group_metrics: DataFrame,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each strategy's mean ``precision_at_k`` over groups.

    Precision takes only ``k + 1`` values. Sampling groups with replacement is therefore equivalent
    to one multinomial draw from their histogram, whose size is independent of the group count.
    """

    def resample(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("precision_at_k")
        values = to_vector(histogram["precision_at_k"])
        counts = to_vector(histogram["count"])
        n_groups = counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            n_groups, counts / n_groups, n_resamples
        )
        low, high = np.quantile(
            samples @ values / n_groups, [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        return pa.table(
            {
                "strategy": histogram["strategy"][:1],
                "precision_at_k": [counts @ values / n_groups],
                "ci_low": [low],
                "ci_high": [high],
            }
        )

    histograms = group_metrics.groupBy("strategy", "precision_at_k").count()
    schema = "strategy string, precision_at_k double, ci_low double, ci_high double"
    return histograms.groupBy("strategy").applyInArrow(resample, schema)


def compute_profile_metrics(
    predictions: DataFrame,
    k: int = TOP_N,
    threshold: float = GROUP_LIKE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_groups, hits, precision_at_k, mse`` for predictions of group mean ratings.

    ``predictions`` has one ``rating`` and ``est`` per group, movie and value of ``by``. A
    group's list is its top ``k`` rows by ``est``, and only groups with rows are counted.
    """
    # Rows per group are bounded by the movie count, so rank them all and read the input once.
    rank = F.row_number().over(
        Window.partitionBy(*by, "group_id").orderBy(*order_by_score_desc("est"))
    )
    return (
        predictions.withColumn("rank", rank)
        .groupBy(*by)
        .agg(
            F.count_if(F.col("rank") == 1).alias("n_groups"),
            F.count_if((F.col("rank") <= k) & is_liked(threshold)).alias("hits"),
            mean_squared_error().alias("mse"),
        )
        .withColumn("precision_at_k", F.try_divide("hits", k * F.col("n_groups")))
        .select(*by, "n_groups", "hits", "precision_at_k", "mse")
    )


def compute_error_by_cold_start(predictions: DataFrame) -> DataFrame:
    """Compute prediction error for each cold-start case and over ``all`` rows."""
    user_known = F.col("user_known")
    movie_known = F.col("movie_known")
    cases = {
        "known": user_known & movie_known,
        "new_user": ~user_known & movie_known,
        "new_movie": user_known & ~movie_known,
        "both_new": ~user_known & ~movie_known,
        "all": F.lit(True),
    }
    error = F.col("error")
    metrics = [
        F.struct(
            F.lit(name).alias("cold_case"),
            F.count_if(condition).alias("n_rows"),
            F.avg(F.when(condition, error * error)).alias("mse"),
            F.avg(F.when(condition, error)).alias("mean_error"),
        )
        for name, condition in cases.items()
    ]
    return (
        predictions.withColumn("error", F.col("est") - F.col("rating"))
        .agg(F.array(*metrics).alias("cases"))
        .select(F.inline("cases"))
        .filter((F.col("n_rows") > 0) | (F.col("cold_case") == "all"))
    )


def compute_error_quantiles(
    predictions: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Approximate absolute error percentiles per value of ``by``, with at most 0.01% rank error."""
    abs_error = F.abs(F.col("est") - F.col("rating"))
    quantiles = F.percentile_approx(
        abs_error, [pct / 100 for pct in percentiles], 10_000
    )
    entries = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), F.col("abs_error"))
    return (
        predictions.groupBy(by)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("abs_error"))
        .select(by, "n_rows", F.inline(entries))
        .select(by, "pct", "n_rows", "abs_error")
    )
