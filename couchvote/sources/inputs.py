"""Readers for the input tables in a data folder, each with an explicit schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.functions.columns import is_valid_rating
from couchvote.models.factor_model import FactorModel
from couchvote.runtime import create_literal_df, materialize
from couchvote.sources import by_header, csv_files
from couchvote.sources.folders import RevisionFolder, exists

_log = logging.getLogger(__name__)

_VECTOR_SCHEMA = "bias double, factors array<double>"

SCHEMAS = {
    "ratings": csv_files.RATINGS.schema,
    "rating_updates": f"{csv_files.RATINGS.schema}, batch_no int",
    "movies": csv_files.MOVIES.schema,
    "user_groups": csv_files.ORDERED_MAPPING.schema,
    "member_predictions": "user_id bigint, movie_id bigint, rating double, est double",
    "csv_lines": (
        "line_id bigint, file_name string, file_kind string, line_no int, line_text string"
    ),
    "saved_models": "model_name string, global_mean double, n_factors int",
    "user_factors": f"user_id bigint, {_VECTOR_SCHEMA}",
    "group_factors": f"group_id bigint, {_VECTOR_SCHEMA}",
    "movie_factors": f"movie_id bigint, model_name string, {_VECTOR_SCHEMA}",
    "rec_requests": (
        "request_id bigint, requested_at timestamp_ntz, model_name string, group_id bigint, "
        "user_ids array<bigint>, strategy string, n_items int"
    ),
}

# Cap the micro-batch size so that an interruption loses little work when processing a backlog.
_MAX_MICRO_BATCH_BYTES = 256 * 2**30

_CSV_READERS = {
    "ratings": by_header.rating_lines,
    "movies": by_header.catalog_records,
    "user_groups": by_header.mapping_lines,
}

# Maps each saved model to the ID column it predicts for and the factor table for those IDs.
_MODEL_FACTOR_TABLES = {
    "member": ("user_id", "user_factors"),
    "group": ("group_id", "group_factors"),
}


def get_model_path(folder: str, model_name: str) -> str:
    """Return the path of the ``member`` or ``group`` model within ``folder``."""
    return f"{folder}/{model_name}_model"


def get_progress_path(folder: str, model_name: str) -> str:
    """Return the path of a model's completed trials and training snapshots within ``folder``."""
    return f"{folder}/{model_name}_progress"


class Inputs:
    """Reads the tables in a folder, each stored as a ``<name>.parquet`` file or directory.

    Ratings, movies and the user-group mapping may be stored as ``<name>.csv`` instead. A CSV table
    written by a job takes precedence over the Parquet table. To read CSV files from any location,
    pass them in ``csv_paths``: ``Inputs(spark, folder, ratings=["votes.csv"])``. Jobs that read CSV
    repeatedly should set ``parse_once``, which materializes each table as scratch Parquet on first
    use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parse_once: bool = False,
        **csv_paths: Sequence[str],
    ):
        if unsupported := csv_paths.keys() - _CSV_READERS:
            raise ValueError(
                f"these tables cannot be read from CSV: {sorted(unsupported)}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.parse_once = parse_once
        self._paths = csv_paths
        self._lines: dict[str, DataFrame] = {}
        self._parsed: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, excluding the rejected lines of a CSV mapping or catalog."""
        if not (paths := self._csv_paths(name)):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        if name not in self._parsed:
            parsed_df = self._parse(name, paths)
            self._parsed[name] = (
                materialize(parsed_df) if self.parse_once else parsed_df
            )
        return self._parsed[name]

    def unused_lines(self, name: str) -> DataFrame:
        """Return the rejected lines of a CSV table, each with its rejection reason."""
        self.table(name)
        if name not in self._lines:
            return create_literal_df(
                self.spark,
                [],
                ", ".join(f"{c} string" for c in by_header.REPORT_COLUMNS),
            )
        return (
            self._lines[name]
            .filter("reason IS NOT NULL")
            .select(by_header.REPORT_COLUMNS)
        )

    def _csv_paths(self, name: str) -> Sequence[str]:
        if name not in _CSV_READERS or self._paths.get(name):
            return self._paths.get(name, ())
        stem = f"{self.folder}/{name}"
        if exists(self.spark, f"{stem}.parquet"):
            return (
                [f"{stem}.csv"]
                if RevisionFolder(self.spark, f"{stem}.csv").latest()
                else []
            )
        if not exists(self.spark, f"{stem}.csv"):
            raise FileNotFoundError(f"neither {stem}.parquet nor {stem}.csv exists")
        return [f"{stem}.csv"]

    def _parse(self, name: str, paths: Sequence[str]) -> DataFrame:
        lines_df = self._lines[name] = _CSV_READERS[name](self.spark, paths)
        if name != "ratings":
            if reject_counts := dict(
                lines_df.groupBy("reason").count().dropna().collect()
            ):
                _log.warning(
                    "lines of %s are left out: %s", ", ".join(paths), reject_counts
                )
            lines_df = lines_df.filter("reason IS NULL")
        return lines_df.drop(*by_header.REPORT_COLUMNS)

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        # The file source only accepts directories and globs; a one-name glob also matches a file.
        glob = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", _MAX_MICRO_BATCH_BYTES
        )
        return reader.schema(SCHEMAS[name]).parquet(glob)

    def valid_ratings(self, name: str = "ratings") -> DataFrame:
        """Return the rows of a ratings table with non-null IDs and a rating on the valid scale."""
        return self.table(name).filter(is_valid_rating())

    def members(self, group_ids: Sequence[int] = ()) -> DataFrame:
        """Return ``user_id, group_id, member_pos``, filtered to ``group_ids`` if given."""
        members_df = self.table("user_groups")
        return (
            members_df.filter(F.col("group_id").isin(*group_ids))
            if group_ids
            else members_df
        )

    def groups(self) -> DataFrame:
        """Return the distinct ``group_id`` values in the user-group mapping."""
        return self.members().select("group_id").distinct()

    def raters(self, name: str = "ratings") -> DataFrame:
        """Return the distinct non-null ``user_id`` values of all ratings, valid or not."""
        return (
            self.table(name)
            .select("user_id")
            .filter(F.col("user_id").isNotNull())
            .distinct()
        )

    def candidates(self) -> DataFrame:
        """Return the candidate movies: the distinct non-null ``movie_id`` values in ``ratings``."""
        movies_df = self.table("ratings").select("movie_id")
        return movies_df.filter(F.col("movie_id").isNotNull()).distinct()

    def model(self, name: str) -> FactorModel:
        """Load the ``member`` or ``group`` model saved by a job, falling back to the tables."""
        if exists(self.spark, get_model_path(self.folder, name)):
            return FactorModel.load(self.spark, get_model_path(self.folder, name))
        id_col, factor_table = _MODEL_FACTOR_TABLES[name]
        matches_model = F.col("model_name") == name
        metadata = self.table("saved_models").filter(matches_model).first()
        if metadata is None:
            raise LookupError(f"{self.folder} holds no saved model named {name!r}")
        movie_factors = (
            self.table("movie_factors").filter(matches_model).drop("model_name")
        )
        return FactorModel(
            id_col,
            metadata.global_mean,
            metadata.n_factors,
            self.table(factor_table),
            movie_factors,
        )
