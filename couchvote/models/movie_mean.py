"""A per-movie mean baseline to benchmark the other models against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Materialize the rating count (``n_ratings``) and rating sum (``total``) per movie."""
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
    return materialize(totals)


class MovieMeanModel:
    """Predicts each movie's mean rating, falling back to the global mean for unrated movies."""

    def __init__(self, ratings: DataFrame):
        self.totals = movie_totals(ratings)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted rating as ``est``."""
        movie_means = self.totals.select(
            "movie_id", (F.col("total") / F.col("n_ratings")).alias("est")
        )
        global_mean = self.totals.agg(F.sum("total") / F.sum("n_ratings")).scalar()
        predictions = skew_aware_join(pairs, movie_means, "movie_id", "left")
        return predictions.withColumn("est", F.coalesce("est", global_mean))
