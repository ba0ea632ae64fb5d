"""Jobs that ingest CSV files and raw lines. Rejected lines go to ``<output>/quarantine``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.operators.profiles import with_group_id
from couchvote.operators.upserts import get_catalog_changes, upsert_mapping
from couchvote.plans.groups import get_mapping_path
from couchvote.runtime import resolve_output_dir
from couchvote.sources.by_header import REPORT_COLUMNS, catalog_records, rating_lines
from couchvote.sources.csv_files import MAPPING, MOVIES, RATINGS, Layout, write_csv
from couchvote.sources.deliveries import IngestionTables
from couchvote.sources.inputs import Inputs
from couchvote.sources.stored import KeyedTable, StoredTable


def _ingest_accepted_lines(
    inputs: Inputs, output_dir: str, layout: Layout
) -> DataFrame:
    tables = IngestionTables(inputs.spark, output_dir, layout)
    tables.load(inputs.table("csv_lines"))
    return tables.accepted.read()


def load_training_input(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ratings: Sequence[str] = (),
    mapping: Sequence[str] = (),
) -> DataFrame:
    """Load the training ratings and their group IDs from CSV files, quarantining all other lines.

    ``ratings`` and ``mapping`` override the data directory's ``ratings.csv`` and
    ``user_groups.csv``. The files may have any name and column order.
    """
    inputs = Inputs(spark, data_dir, user_groups=mapping)
    # A shuffle hash join streams the lines; a sort-merge join would buffer all their raw text.
    members = inputs.members().hint("shuffle_hash")
    lines = rating_lines(spark, ratings or [f"{data_dir}/ratings.csv"])
    lines = with_group_id(lines, members, "left")
    reason = F.coalesce("reason", F.when(F.isnull("group_id"), "ungrouped_user"))
    lines = lines.withColumn("reason", reason)
    rejected = lines.filter("reason IS NOT NULL").select(REPORT_COLUMNS)
    quarantine = StoredTable(spark, f"{resolve_output_dir(spark, output)}/quarantine")
    quarantine.replace(rejected.union(inputs.unused_lines("user_groups")))
    return lines.filter("reason IS NULL").select("group_id", *RATINGS.names)


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    movies: Sequence[str] = (),
) -> DataFrame:
    """Load movies and their source file names from catalogue files, quarantining other records.

    ``movies`` overrides the data directory's ``movies.csv`` with files of any name and column
    order. Each needs ``movieId`` and ``title``. Empty or missing titles and genres become null.
    """
    records = catalog_records(spark, movies or [f"{data_dir}/movies.csv"])
    quarantine = StoredTable(spark, f"{resolve_output_dir(spark, output)}/quarantine")
    quarantine.replace(records.filter("reason IS NOT NULL").select(REPORT_COLUMNS))
    return (
        records.filter("reason IS NULL")
        .select("file_name", *MOVIES.names)
        .replace("", None)
    )


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming ratings into a typed table; a rerun appends only new lines."""
    lines = _ingest_accepted_lines(
        Inputs(spark, data_dir), resolve_output_dir(spark, output), RATINGS
    )
    return lines.select("file_name", *RATINGS.names)


def merge_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming titles and genres into a stored copy of the catalogue."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    movies = inputs.table("movies")
    catalog = KeyedTable(spark, f"{output_dir}/catalog", ["movie_id"])
    if not catalog.exists():
        catalog.replace(movies.withColumn("change_kind", F.lit("kept")))
    catalog.add(
        get_catalog_changes(movies, _ingest_accepted_lines(inputs, output_dir, MOVIES))
    )
    return catalog.read()


def merge_mapping_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming group assignments into the mapping and write the result as CSV."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    mapping = upsert_mapping(
        inputs.members(), _ingest_accepted_lines(inputs, output_dir, MAPPING)
    )
    write_csv(mapping, get_mapping_path(output_dir), MAPPING)
    return mapping
