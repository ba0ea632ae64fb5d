"""Jobs that expose the random splits used in training for external experiments."""

from pyspark.sql import DataFrame, SparkSession

from couchvote.defaults import N_FOLDS, SEED, TUNING_TEST_SIZE
from couchvote.operators.profiles import compute_group_means, with_group_id
from couchvote.operators.splits import fold_split, holdout_split
from couchvote.runtime import materialize
from couchvote.sources.inputs import Inputs


def holdout_split_profiles(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TUNING_TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign an exact fraction of all group profile rows to the test set."""
    inputs = Inputs(spark, data_dir)
    profiles = materialize(
        compute_group_means(inputs.valid_ratings(), inputs.members())
    )
    return holdout_split(profiles, test_size, seed, key=["group_id", "movie_id"])


def stratified_split_by_group(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TUNING_TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign an exact fraction of each group's ratings to the test set."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.valid_ratings()
    group_ratings = with_group_id(ratings, inputs.members()).select(
        "group_id", *ratings.columns
    )
    return holdout_split(group_ratings, test_size, seed, within=["group_id"])


def cross_validation_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign all valid ratings to folds of near-equal size."""
    return fold_split(Inputs(spark, data_dir).valid_ratings(), n_folds, seed)
