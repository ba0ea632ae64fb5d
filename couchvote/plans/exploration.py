"""Exploratory jobs that summarise the ratings without using a model.

Jobs that take ``group_ids`` cover all groups by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.operators import catalog, profiles
from couchvote.operators.audit import audit_ratings
from couchvote.sources.inputs import Inputs


def _load_ratings_members_movies(
    inputs: Inputs, group_ids: Sequence[int]
) -> tuple[DataFrame, ...]:
    return inputs.valid_ratings(), inputs.members(group_ids), inputs.table("movies")


def group_rating_history(
    spark: SparkSession, data_dir: str, group_ids: Sequence[int] = ()
) -> DataFrame:
    """List group members' valid ratings of catalogue movies, with titles."""
    return profiles.get_history_with_titles(
        *_load_ratings_members_movies(Inputs(spark, data_dir), group_ids)
    )


def group_rating_matrix(
    spark: SparkSession, data_dir: str, group_ids: Sequence[int] = ()
) -> DataFrame:
    """Build a sparse user-by-title rating matrix for each group, omitting unrated cells."""
    return profiles.build_sparse_matrix(
        *_load_ratings_members_movies(Inputs(spark, data_dir), group_ids)
    )


def full_rating_matrices(
    spark: SparkSession, data_dir: str, group_ids: Sequence[int] = ()
) -> DataFrame:
    """Build each group's dense matrix: a header row of titles, then an aligned row per member."""
    return profiles.build_dense_matrices(
        *_load_ratings_members_movies(Inputs(spark, data_dir), group_ids)
    )


def wide_rating_matrix(spark: SparkSession, data_dir: str, group_id: int) -> DataFrame:
    """Pivot one group's ratings into a user-by-title matrix with a column per title."""
    return profiles.build_wide_matrix(
        *_load_ratings_members_movies(Inputs(spark, data_dir), [group_id])
    )


def top_rated_per_member(
    spark: SparkSession, data_dir: str, group_ids: Sequence[int] = (), n: int = 5
) -> DataFrame:
    """List each group member's ``n`` highest-rated movies."""
    return profiles.get_top_rated_movies(
        *_load_ratings_members_movies(Inputs(spark, data_dir), group_ids), n
    )


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the members' ratings into one profile per group, as used by the group model."""
    inputs = Inputs(spark, data_dir)
    return profiles.build_group_profiles(inputs.valid_ratings(), inputs.members())


def candidate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate movies with their row counts, distinct user counts and titles."""
    inputs = Inputs(spark, data_dir)
    listed_movies = inputs.table("movies").select(
        "movie_id", F.lit(True).alias("is_listed"), "title"
    )
    rating_counts = catalog.movie_rating_counts(inputs.table("ratings"))
    return rating_counts.join(listed_movies, "movie_id", "left").fillna(
        {"is_listed": False}
    )


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and groups that rated each movie, using sketches."""
    inputs = Inputs(spark, data_dir)
    return catalog.approximate_audience(inputs.table("ratings"), inputs.members())


def audit_rating_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and updates that training would silently ignore."""
    inputs = Inputs(spark, data_dir)

    def audit_table(name: str) -> DataFrame:
        issue_counts = audit_ratings(
            inputs.table(name), inputs.members(), inputs.table("movies")
        )
        return issue_counts.select(F.lit(name).alias("source_table"), "*")

    return audit_table("ratings").union(audit_table("rating_updates"))
