"""Data quality checks for ratings that violate the schema or would be dropped before training."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.functions.columns import is_in_rating_scale

_RATING_STEP = 0.5


def audit_ratings(
    ratings: DataFrame, members: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``check_name, n_rows`` for nine independent checks, including zero counts."""
    rating = F.col("rating")
    is_missing = rating.isNull() | F.isnan(rating)
    row_checks = {
        "all": F.lit(True),
        "null_user": F.col("user_id").isNull(),
        "null_movie": F.col("movie_id").isNull(),
        "missing_rating": is_missing,
        "off_scale": ~is_missing & ~is_in_rating_scale("rating"),
        "off_step": is_in_rating_scale("rating") & (rating % _RATING_STEP != 0),
    }
    counts = ratings.agg(
        *(F.count_if(check).alias(name) for name, check in row_checks.items())
    )
    results = [counts.unpivot([], list(row_checks), "check_name", "n_rows")]

    def count_by(*keys: str) -> DataFrame:
        return ratings.select(*keys).dropna().groupBy(*keys).count()

    key_checks = {
        "repeated_pair": count_by("user_id", "movie_id").withColumn(
            "count", F.col("count") - 1
        ),
        "ungrouped_user": count_by("user_id").join(members, "user_id", "left_anti"),
        "unlisted_movie": count_by("movie_id").join(movies, "movie_id", "left_anti"),
    }
    n_rows = F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows")
    for name, violations in key_checks.items():
        results.append(violations.agg(F.lit(name).alias("check_name"), n_rows))
    return reduce(DataFrame.unionByName, results)
