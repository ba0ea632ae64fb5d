"""Movie catalog operators: title lookups, genres and audience metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.operators.profiles import with_group_id

# HyperLogLog sketches of 2**13 buckets: a standard error near 1.2% at 8 KiB per movie at most.
_SKETCH_BITS = 13


def with_titles(
    recs: DataFrame, movies: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add ``title`` after ``movie_id``. Dropping movies not in the catalog leaves rank gaps.

    Spark broadcasts a small catalog. When joining a large one, it splits the skewed partition
    of a movie that appears in every list.
    """
    titles = movies.select("movie_id", "title")
    columns = list(recs.columns)
    columns.insert(columns.index("movie_id") + 1, "title")
    return recs.join(titles, "movie_id", "left" if keep_unlisted else "inner").select(
        columns
    )


def filter_movies_by_id(movies: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the catalog rows matching ``ids``, ignoring duplicate and unknown ids."""
    return movies.join(ids.select("movie_id").distinct(), "movie_id", "left_semi")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genre`` for each distinct, non-empty genre in the ``genres`` string."""
    genres = F.array_distinct(F.array_remove(F.split("genres", r"\|"), ""))
    return movies.select("movie_id", F.explode(genres).alias("genre"))


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the ratings (``n_rows``) and distinct users (``n_users``) of each rated movie."""
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )


def approximate_audience(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``n_rows`` and approximate distinct user and group counts for each rated movie.

    Tasks shuffle one sketch per movie instead of every distinct pair.
    """
    group_ratings = with_group_id(
        ratings.filter(F.col("movie_id").isNotNull()), members, "left"
    )
    return group_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
            "approx_users"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("group_id", _SKETCH_BITS)).alias(
            "approx_groups"
        ),
    )


def with_exposure_metrics(
    candidates: DataFrame, recs: DataFrame, members: DataFrame
) -> DataFrame:
    """Add the number of groups and members each candidate is recommended to, and its best rank."""
    group_sizes = members.groupBy("group_id").count()
    exposure = (
        recs.join(group_sizes, "group_id")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("count").alias("n_members"),
            F.min("rank").alias("best_rank"),
        )
    )
    return candidates.join(exposure, "movie_id", "left").fillna(
        0, ["n_groups", "n_members"]
    )
