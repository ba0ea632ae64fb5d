"""Baseline models with user and movie biases but no latent factors.

Both fit functions take valid ratings and return a ``FactorModel`` whose tables also include
``n_ratings``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.models.factor_model import FactorModel
from couchvote.models.movie_mean import movie_totals
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import cached, materialize, get_task_count


def _mean_rating(totals: DataFrame, count_col: str) -> float:
    mean = totals.agg(F.sum("total") / F.sum(count_col)).first()[0]
    if mean is None:
        raise ValueError("there are no ratings to fit a model on")
    return mean


def _build_bias_model(mean: float, users: DataFrame, movies: DataFrame) -> FactorModel:
    columns = ["n_ratings", "bias", F.array().cast("array<double>").alias("factors")]
    return FactorModel(
        "user_id",
        mean,
        0,
        users.select("user_id", *columns),
        movies.select("movie_id", *columns),
    )


def fit_damped_biases(
    ratings: DataFrame, movie_damping: float = 25, user_damping: float = 10
) -> FactorModel:
    """Fit movie biases, then user biases on the residuals, shrinking those with few ratings."""
    totals = movie_totals(ratings)
    mean = _mean_rating(totals, "n_ratings")
    n_ratings = F.col("n_ratings")
    movie_bias = (F.col("total") - mean * n_ratings) / (movie_damping + n_ratings)
    movies = totals.withColumn("bias", movie_bias)
    user_bias = F.sum(F.col("rating") - mean - F.col("bias")) / (
        user_damping + F.count("*")
    )
    users = (
        skew_aware_join(ratings, movies.select("movie_id", "bias"), "movie_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), user_bias.alias("bias"))
    )
    return _build_bias_model(mean, users, movies)


def fit_least_squares_biases(
    ratings: DataFrame,
    reg_param: float = 0.1,
    tolerance: float = 1e-9,
    max_steps: int = 200,
) -> FactorModel:
    """Jointly fit user and movie biases by least squares, with an L2 ``reg_param`` per rating.

    At the optimum, a user's bias is the shrunken mean of their residuals after movie biases.
    Substituting this gives a positive definite linear system in the movie biases alone, which the
    conjugate gradient method solves with one pass over the ratings per step. Unlike alternating
    least squares, this converges quickly even when the user-movie graph is poorly connected.
    """
    shrinkage = 1 / (1 + reg_param)
    n = F.col("n")
    # Aggregate per user and movie to limit skew: no user can have more rows than there are movies.
    pair_totals = (
        ratings.groupBy("user_id", "movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .repartition(get_task_count(ratings.sparkSession), "user_id")
    )
    with cached(pair_totals) as pairs:
        mean = _mean_rating(pairs, "n")
        centered = pairs.withColumn("total", F.col("total") - n * mean)
        mean_residual = F.sum(F.col("total") - n * F.col("user_bias")) / F.sum(n)
        initial_residuals = (
            _with_user_biases(centered, shrinkage)
            .groupBy("movie_id")
            .agg(
                F.sum(n).alias("n_ratings"),
                (shrinkage * mean_residual).alias("residual"),
            )
        )
        movies = _solve_movie_biases(
            pairs, initial_residuals, shrinkage, tolerance, max_steps
        )
        residuals = skew_aware_join(
            centered, movies.select("movie_id", "bias"), "movie_id"
        ).withColumn("total", F.col("total") - n * F.col("bias"))
        return _build_bias_model(
            mean, materialize(_compute_user_biases(residuals, shrinkage)), movies
        )


def _compute_user_biases(pairs: DataFrame, shrinkage: float) -> DataFrame:
    """Compute each user's regularized least-squares ``bias`` from the ``total`` of their pairs."""
    bias = shrinkage * F.sum("total") / F.sum("n")
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"), bias.alias("bias")
    )


def _with_user_biases(pairs: DataFrame, shrinkage: float) -> DataFrame:
    """Add ``user_bias``. Both sides are partitioned by user, so the join needs no shuffle."""
    biases = _compute_user_biases(pairs, shrinkage).select(
        "user_id", F.col("bias").alias("user_bias")
    )
    return pairs.join(biases.hint("shuffle_hash"), "user_id")


def _solve_movie_biases(
    pairs: DataFrame,
    initial_residuals: DataFrame,
    shrinkage: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for movie biases by conjugate gradient, given each ``residual`` at zero bias."""
    n = F.col("n")
    weight = F.col("n_ratings")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("effect")
    products = (residual * residual, direction * matvec, matvec * matvec)
    inner_products = [F.sum(weight * product) for product in products]
    movies = materialize(initial_residuals).withColumns(
        {"bias": F.lit(0.0), "direction": residual}
    )
    for _ in range(max_steps):
        # Matrix-vector product: the search direction minus the part absorbed by the user biases.
        pair_directions = skew_aware_join(
            pairs, movies.select("movie_id", direction), "movie_id"
        )
        user_correction = (
            _with_user_biases(
                pair_directions.withColumn("total", n * direction), shrinkage
            )
            .groupBy("movie_id")
            .agg((shrinkage * F.sum(n * F.col("user_bias")) / F.sum(n)).alias("effect"))
        )
        movies = movies.join(user_correction, "movie_id").withColumn(
            "effect", direction - matvec
        )
        movies = materialize(movies)
        residual_norm_sq, curvature, matvec_norm_sq = movies.agg(
            *inner_products
        ).first()
        if residual_norm_sq <= tolerance**2:
            return movies
        step_size = residual_norm_sq / curvature
        # Ratio of new to old squared residual norm, clamped as smaller values are lost to rounding.
        beta = max(step_size * step_size * matvec_norm_sq / residual_norm_sq - 1, 1e-12)
        new_residual = residual - step_size * matvec
        movies = movies.withColumns(
            {
                "bias": F.col("bias") + step_size * direction,
                "residual": new_residual,
                "direction": new_residual + beta * direction,
            }
        ).drop("effect")
        if residual_norm_sq * beta <= tolerance**2:
            return movies
    raise RuntimeError(f"the biases did not converge in {max_steps} steps")
