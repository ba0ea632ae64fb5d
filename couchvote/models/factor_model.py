"""A matrix factorization model held as two vector tables, with self-contained persistence."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import RATING_SCALE
from couchvote.functions.columns import clip, dot
from couchvote.functions.matrices import to_matrix
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import is_broadcastable, create_literal_df, repartition_if_small
from couchvote.sources.folders import Revision, RevisionFolder, exists

# Session config: maximum bytes of movie vectors to broadcast or to hold in a single task.
MAX_BLOCK_BYTES_SETTING = "spark.couchvote.maxMovieBlockBytes"
_DEFAULT_MAX_BLOCK_BYTES = 128 * 2**20
# Memory per movie on top of its factors: the id, the bias and a few intermediate predictions.
_OVERHEAD_BYTES_PER_MOVIE = 144

# Default revision label for a model saved without lineage information.
UNKNOWN_ORIGIN = "model"

# Fitted values use only a few bits of each double, which the default codec compresses poorly.
FACTOR_WRITE_OPTIONS = {"compression": "zstd"}

_HEADER_SCHEMA = (
    "subject string, global_mean double, n_factors int, low double, high double"
)
_MODEL_TABLES = ("header", "subjects", "movies")


class PairModel(Protocol):
    """The minimal model interface required to generate recommendations."""

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add the prediction ``est`` to rows with a user or group id and a ``movie_id``."""


# Maps subject vectors and movie vectors to a prediction matrix with one row per subject.
BlockPredictor = Callable[[pa.Array, pa.Array], np.ndarray]


@runtime_checkable
class BlockModel(Protocol):
    """A model that scores blocks of pairs inside a task, without materializing the pairs as rows.

    A *vector* is the model's representation of a subject or movie, and can be of any Spark type.
    """

    subject: str
    subjects: DataFrame

    def with_vectors(
        self, df: DataFrame, key: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``vector`` for the subject or movie whose id is in the column ``key``."""

    def movies_per_block(self) -> int:
        """Return the maximum number of movie vectors a task may hold at once."""

    def estimator(self) -> BlockPredictor:
        """Return an executor-side function that scores a subject batch against a movie block."""


def max_block_bytes(spark: SparkSession) -> int:
    """Return the session's size limit for movie vectors that are broadcast or held by one task."""
    return int(spark.conf.get(MAX_BLOCK_BYTES_SETTING, str(_DEFAULT_MAX_BLOCK_BYTES)))


class IncompleteModelError(RuntimeError):
    """Raised when a directory does not contain a complete model."""


@dataclass(frozen=True)
class FactorModel:
    """Predicts ``global_mean`` + both biases + the dot product of both factor vectors.

    A *subject* is the user or group whose preferences are modelled; ``subject`` names its id
    column. ``subjects`` and ``movies`` each contain an id, ``bias`` and ``factors``. An unknown id
    contributes no bias and no dot product. With zero factors, this is a bias-only model.
    """

    subject: str
    global_mean: float
    n_factors: int
    subjects: DataFrame
    movies: DataFrame
    scale: tuple[float, float] = RATING_SCALE

    @property
    def side(self) -> str:
        """The subject type: ``user`` or ``group``."""
        return self.subject.removesuffix("_id")

    def transform(self, pairs: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add ``est``, clipped to the rating scale, and a flag per id for whether it is known.

        For streaming input, ``like`` is a representative static DataFrame used to detect hot keys.
        """
        skew_reference = pairs if like is None else like
        subjects = self.subjects.selectExpr(
            self.subject, "bias AS _own_bias", "factors AS _own"
        )
        movies = self.movies.selectExpr(
            "movie_id", "bias AS _movie_bias", "factors AS _movie"
        )
        joined = skew_aware_join(
            repartition_if_small(pairs), subjects, self.subject, "left", skew_reference
        )
        # Every row now carries a vector, so avoiding a shuffle justifies a larger broadcast.
        if is_broadcastable(movies) or movies.count() <= self.movies_per_block():
            joined = joined.join(F.broadcast(movies), "movie_id", "left")
        else:
            joined = skew_aware_join(joined, movies, "movie_id", "left", skew_reference)
        subject_bias = F.col("_own_bias")
        movie_bias = F.col("_movie_bias")
        terms = (subject_bias, movie_bias, dot("_own", "_movie", self.n_factors))
        prediction = sum(
            (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.global_mean)
        )
        return joined.select(
            *pairs.columns,
            clip(prediction, *self.scale).alias("est"),
            subject_bias.isNotNull().alias(f"{self.side}_known"),
            movie_bias.isNotNull().alias("movie_known"),
        )

    def with_vectors(
        self, df: DataFrame, key: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``vector``: the bias followed by the factors of the id in ``key``, zeros if unknown.

        If ``df`` may be skewed on ``key``, pass a representative ``like`` to detect hot keys.
        """
        vectors = (self.movies if key == "movie_id" else self.subjects).select(
            key, bias_factor_vector()
        )
        zeros = F.array_repeat(F.lit(0.0), self.n_factors + 1)
        if like is None:
            joined = df.join(vectors, key, "left")
        else:
            joined = skew_aware_join(df, vectors, key, "left", like)
        return joined.withColumn("vector", F.coalesce("vector", zeros))

    def movies_per_block(self) -> int:
        """Return the maximum number of movie vectors a task may hold at once."""
        bytes_per_movie = 8 * self.n_factors + _OVERHEAD_BYTES_PER_MOVIE
        return max(1, max_block_bytes(self.movies.sparkSession) // bytes_per_movie)

    def estimator(self) -> BlockPredictor:
        """Return an executor-side function that scores a subject batch against a movie block."""
        return partial(_predict_block, self.global_mean, self.scale)

    def parameters(self) -> DataFrame:
        """Union both vector tables into ``side, id``, their other columns, and ``global_mean``."""

        def with_side(df: DataFrame, side: str) -> DataFrame:
            renamed = df.withColumnRenamed(f"{side}_id", "id")
            return renamed.select(F.lit(side).alias("side"), "*")

        combined = with_side(self.subjects, self.side).unionByName(
            with_side(self.movies, "movie")
        )
        return combined.withColumn("global_mean", F.lit(self.global_mean))

    def extended_by(self, new_subjects: DataFrame) -> "FactorModel":
        """Return a copy of the model with the vectors of ``new_subjects`` appended."""
        new_vectors = new_subjects.select(self.subjects.columns)
        return replace(self, subjects=self.subjects.unionByName(new_vectors))

    def save(self, path: str, origin: str = UNKNOWN_ORIGIN) -> None:
        """Write the model as a new revision, which supersedes the previous one once committed.

        ``origin`` labels the revision with the model's lineage.
        """
        spark = self.subjects.sparkSession
        header_row = (self.subject, self.global_mean, self.n_factors, *self.scale)

        def write_revision(revision: Revision) -> None:
            _write_vectors(self.subjects, self.subject, f"{revision.path}/subjects")
            _write_vectors(self.movies, "movie_id", f"{revision.path}/movies")
            n_vectors = F.lit(_count_vectors(spark, revision)).cast("bigint")
            header = create_literal_df(spark, [header_row], _HEADER_SCHEMA).withColumn(
                "n_vectors", n_vectors
            )
            header.write.parquet(f"{revision.path}/header")

        RevisionFolder(spark, path).commit(origin, write_revision)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FactorModel":
        """Load a model using only its directory; raise ``IncompleteModelError`` if incomplete."""
        revision = RevisionFolder(spark, path).latest()
        if not revision or not all(
            exists(spark, f"{revision.path}/{table}") for table in _MODEL_TABLES
        ):
            raise IncompleteModelError(f"{path} holds no completely written model")
        reader = spark.read.schema(f"{_HEADER_SCHEMA}, n_vectors bigint")
        header = reader.parquet(f"{revision.path}/header").first()
        if header is None or header.n_vectors != _count_vectors(spark, revision):
            raise IncompleteModelError(f"files of the model in {path} are missing")
        return FactorModel(
            header.subject,
            header.global_mean,
            header.n_factors,
            _read_vectors(spark, revision, "subjects").withColumnRenamed(
                "id", header.subject
            ),
            _read_vectors(spark, revision, "movies").withColumnRenamed(
                "id", "movie_id"
            ),
            (header.low, header.high),
        )


def _predict_block(
    mean: float, scale: tuple[float, float], subjects: pa.Array, movies: pa.Array
) -> np.ndarray:
    weights = to_matrix(movies, -1).copy()
    baseline = mean + weights[:, 0]
    weights[:, 0] = 1
    return np.clip(to_matrix(subjects, -1) @ weights.T + baseline, *scale)


def bias_factor_vector() -> Column:
    """Concatenate ``bias`` and ``factors`` into the ``vector`` layout used by executor code."""
    return F.concat(F.array("bias"), "factors").alias("vector")


def _write_vectors(df: DataFrame, key: str, path: str) -> None:
    vectors = df.select(F.col(key).cast("bigint").alias("id"), "bias", "factors")
    vectors.write.options(**FACTOR_WRITE_OPTIONS).parquet(path)


def _read_vectors(spark: SparkSession, revision: Revision, *tables: str) -> DataFrame:
    reader = spark.read.schema("id bigint, bias double, factors array<double>")
    return reader.parquet(*(f"{revision.path}/{table}" for table in tables))


def _count_vectors(spark: SparkSession, revision: Revision) -> int:
    return _read_vectors(spark, revision, "subjects", "movies").count()
