"""Jobs that assign users to groups and list group members."""

import random

from pyspark.sql import DataFrame, SparkSession

from couchvote.defaults import GROUP_SIZE, SEED
from couchvote.operators.grouping import assign_groups, extend_groups
from couchvote.operators.profiles import paginate_rosters, build_rosters
from couchvote.operators.splits import sample_rows
from couchvote.operators.taste import taste_groups
from couchvote.runtime import resolve_output_dir
from couchvote.sources.csv_files import ORDERED_MAPPING, write_csv
from couchvote.sources.inputs import Inputs


def get_mapping_path(directory: str) -> str:
    """Return the mapping CSV path in ``directory``, named so it can be used as a data directory."""
    return f"{directory}/user_groups.csv"


def assign_users_to_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_size: int = GROUP_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign all raters to groups of near-equal size and write the mapping as CSV."""
    path = get_mapping_path(resolve_output_dir(spark, output))
    mapping = assign_groups(Inputs(spark, data_dir).raters(), group_size, seed)
    written_path = write_csv(mapping, path, ORDERED_MAPPING)
    return spark.read.csv(written_path, ORDERED_MAPPING.schema, header=True)


def place_ungrouped_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_size: int = GROUP_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign ungrouped raters to new groups and write the extended mapping."""
    inputs = Inputs(spark, data_dir)
    raters = inputs.raters().union(inputs.raters("rating_updates"))
    mapping = extend_groups(inputs.members(), raters, group_size, seed)
    write_csv(
        mapping, get_mapping_path(resolve_output_dir(spark, output)), ORDERED_MAPPING
    )
    return mapping


def form_taste_groups(
    spark: SparkSession, data_dir: str, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Cluster the member model's users by their factors, so that one list suits a whole group."""
    return taste_groups(Inputs(spark, data_dir).table("user_factors"), group_size)


def group_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's members in order, with its rating, rater and movie counts."""
    inputs = Inputs(spark, data_dir)
    return build_rosters(inputs.members(), inputs.valid_ratings())


def group_roster_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """List each group's members in order, paginated to bound the row size for large groups."""
    return paginate_rosters(Inputs(spark, data_dir).members(), page_size)


def sample_memberships(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int | None = None
) -> DataFrame:
    """Sample ``n`` mapping rows for a spot check; pass ``seed`` for a reproducible sample."""
    memberships = Inputs(spark, data_dir).members().select("user_id", "group_id")
    seed = random.getrandbits(63) if seed is None else seed
    return sample_rows(memberships, n, ["user_id"], seed)
