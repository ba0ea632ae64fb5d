"""Jobs that evaluate the saved models on new ratings and compare them with each other."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import GROUP_LIKE_THRESHOLD, LIKE_THRESHOLD, TOP_N, MIN_LIKES
from couchvote.models.movie_mean import MovieMeanModel
from couchvote.operators import evaluation
from couchvote.operators.catalog import with_exposure_metrics, movie_rating_counts
from couchvote.operators.profiles import compute_group_means
from couchvote.operators.skew import skew_aware_join
from couchvote.operators.strategies import (
    AVERAGE,
    LEAST_MISERY,
    STRATEGIES,
    aggregate_estimates,
)
from couchvote.runtime import materialize
from couchvote.serving.recommender import MatrixRecommender, create_recommender
from couchvote.sources.inputs import Inputs


def _score_updates(inputs: Inputs) -> DataFrame:
    return inputs.model("member").transform(inputs.valid_ratings("rating_updates"))


def _build_update_profiles(inputs: Inputs) -> DataFrame:
    return compute_group_means(inputs.valid_ratings("rating_updates"), inputs.members())


def _build_group_model_lists(
    inputs: Inputs, candidates: DataFrame, n: int
) -> DataFrame:
    return create_recommender(inputs.model("group"), candidates).best_movies(
        inputs.groups(), n
    )


def score_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the member model's estimate to each new rating, including those with unknown ids."""
    return _score_updates(Inputs(spark, data_dir)).drop("rated_at", "batch_no")


def model_error_by_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member model's error on new ratings, grouped by cold-start case."""
    return evaluation.compute_error_by_cold_start(
        _score_updates(Inputs(spark, data_dir))
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the member model's absolute error per batch."""
    scored = _score_updates(Inputs(spark, data_dir))
    return evaluation.compute_error_quantiles(scored, "batch_no", percents)


def member_model_precision(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_N,
    threshold: float = LIKE_THRESHOLD,
    min_ratings: int = MIN_LIKES,
) -> DataFrame:
    """Evaluate the member model on new ratings by precision@k per strategy, as in training."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.valid_ratings("rating_updates")
    members = inputs.members()
    scored = _score_updates(inputs).select("user_id", "movie_id", "rating", "est")
    estimates = materialize(skew_aware_join(scored, members, "user_id", like=updates))
    relevant = evaluation.relevant_movies(estimates, threshold, min_ratings)
    return evaluation.strategy_precision(
        aggregate_estimates(estimates, n=k), relevant, members, k
    )


def group_model_precision(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_N,
    threshold: float = GROUP_LIKE_THRESHOLD,
) -> DataFrame:
    """Evaluate the group model by precision@k and MSE on the groups' new ratings."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.model("group").transform(
        materialize(_build_update_profiles(inputs))
    )
    return evaluation.compute_profile_metrics(scored, k, threshold)


def compare_approaches(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_N,
    threshold: float = GROUP_LIKE_THRESHOLD,
) -> DataFrame:
    """Compare the group model, aggregated member estimates and movie means on new ratings."""
    inputs = Inputs(spark, data_dir)
    join_keys = ["group_id", "movie_id"]
    test_df = materialize(_build_update_profiles(inputs))
    recommender = MatrixRecommender(
        inputs.model("member"), test_df.select("movie_id").distinct()
    )
    group_scores = recommender.group_scores(
        inputs.members(), test_df, [AVERAGE, LEAST_MISERY]
    )
    scored_dfs = [
        group_scores.withColumnsRenamed({"strategy": "approach", "score": "est"}).join(
            test_df, join_keys
        )
    ]
    models = {
        "group_model": inputs.model("group"),
        "movie_mean": MovieMeanModel(inputs.valid_ratings()),
    }
    for name, model in models.items():
        estimates = model.transform(test_df).withColumn("approach", F.lit(name))
        scored_dfs.append(estimates.select(scored_dfs[0].columns))
    combined = reduce(DataFrame.union, scored_dfs)
    metrics = evaluation.compute_profile_metrics(
        combined, k, threshold, by=["approach"]
    )
    return metrics.select("approach", "mse", "hits", "precision_at_k")


def approach_list_agreement(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Compute the per-group overlap between the group model and average strategy lists."""
    inputs = Inputs(spark, data_dir)
    candidates = materialize(inputs.candidates())
    recommender = create_recommender(inputs.model("member"), candidates)
    average_lists = recommender.group_lists(inputs.members(), AVERAGE, n)
    group_model_lists = _build_group_model_lists(inputs, candidates, n)
    agreement = evaluation.add_list_agreement(
        inputs.groups(), group_model_lists, average_lists
    )
    known_groups = inputs.table("group_factors").select(
        "group_id", F.lit(True).alias("group_known")
    )
    return agreement.join(known_groups, "group_id", "left").fillna(
        {"group_known": False}
    )


def member_satisfaction(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Compute the mean and minimum member satisfaction per group and strategy."""
    inputs = Inputs(spark, data_dir)
    recommender = MatrixRecommender(inputs.model("member"), inputs.candidates())
    lists = recommender.group_lists(inputs.members(), STRATEGIES, n)
    return recommender.satisfaction(inputs.members(), lists)


def movie_exposure(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Compare each movie's exposure in the group model's lists with its rating count."""
    inputs = Inputs(spark, data_dir)
    rating_counts = materialize(
        movie_rating_counts(inputs.table("ratings")).select("movie_id", "n_rows")
    )
    return with_exposure_metrics(
        rating_counts,
        _build_group_model_lists(inputs, rating_counts, n),
        inputs.members(),
    )
