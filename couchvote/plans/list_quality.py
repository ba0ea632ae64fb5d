"""Jobs that evaluate the strategies on input predictions with known ground-truth ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from couchvote.defaults import LIKE_THRESHOLD, TOP_N, MIN_LIKES, SEED
from couchvote.operators import evaluation
from couchvote.operators.strategies import aggregate_estimates
from couchvote.plans.strategies import aggregate_all_strategies, load_member_estimates
from couchvote.sources.inputs import Inputs


def _build_lists_and_estimates(inputs: Inputs, k: int) -> tuple[DataFrame, DataFrame]:
    estimates = load_member_estimates(inputs, reread=True)
    return aggregate_estimates(estimates, n=k), estimates


def group_relevant_movies(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LIKE_THRESHOLD,
    min_ratings: int = MIN_LIKES,
) -> DataFrame:
    """Find each group's relevant movies, the ground truth for evaluating its lists."""
    estimates = load_member_estimates(Inputs(spark, data_dir))
    return evaluation.relevant_movies(estimates, threshold, min_ratings)


def strategy_precision(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_N,
    threshold: float = LIKE_THRESHOLD,
    min_ratings: int = MIN_LIKES,
) -> DataFrame:
    """Compare the strategies by their mean precision at ``k`` over all groups."""
    inputs = Inputs(spark, data_dir)
    ranked_lists, estimates = _build_lists_and_estimates(inputs, k)
    relevant = evaluation.relevant_movies(estimates, threshold, min_ratings)
    return evaluation.strategy_precision(ranked_lists, relevant, inputs.members(), k)


def strategy_hits_per_group(
    spark: SparkSession, data_dir: str, k: int = TOP_N
) -> DataFrame:
    """List the recommended movies that were relevant, per group and strategy."""
    inputs = Inputs(spark, data_dir)
    ranked_lists, estimates = _build_lists_and_estimates(inputs, k)
    return evaluation.hits_per_group(
        ranked_lists, evaluation.relevant_movies(estimates), inputs.members(), k
    )


def strategy_precision_intervals(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_N,
    n_resamples: int = 1000,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each strategy's precision."""
    group_hits = strategy_hits_per_group(spark, data_dir, k)
    return evaluation.bootstrap_precision_intervals(
        group_hits, n_resamples, level, seed
    )


def precision_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (1, 3, 5, 10),
    thresholds: Sequence[float] = (3.0, 3.5, 4.0),
    minimums: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute precision across list lengths and relevance criteria, reusing one set of lists."""
    inputs = Inputs(spark, data_dir)
    ranked_lists, estimates = _build_lists_and_estimates(inputs, max(lengths))
    return evaluation.precision_sweep(
        ranked_lists, estimates, inputs.members(), lengths, thresholds, minimums
    )


def strategy_ranking_quality(
    spark: SparkSession, data_dir: str, k: int = TOP_N
) -> DataFrame:
    """Evaluate the strategies by recall, MRR and NDCG at ``k``."""
    ranked_lists, estimates = _build_lists_and_estimates(Inputs(spark, data_dir), k)
    return evaluation.compute_ranking_metrics(
        ranked_lists, evaluation.relevant_movies(estimates), k
    )


def strategy_list_overlap(
    spark: SparkSession, data_dir: str, k: int = TOP_N
) -> DataFrame:
    """Measure the overlap between the recommendations of each pair of strategies."""
    return evaluation.compute_list_overlap(
        aggregate_all_strategies(spark, data_dir, n=k)
    )
