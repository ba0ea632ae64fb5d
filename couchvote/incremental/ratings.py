"""Incremental upserts of rating batches into the current ratings and group profiles.

Each batch has a label, and tables skip labels they have already applied, so an interrupted run
resumes on restart. Labels end with a checksum of the batch's rows, so a batch that has since gained
rows is reapplied, leaving its previously applied ratings unchanged.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.functions.columns import is_valid_rating, invalid_rating_reason
from couchvote.operators.profiles import with_group_id
from couchvote.operators.upserts import (
    RATING_KEY,
    RATING_PRECEDENCE,
    get_latest_ratings,
)
from couchvote.sources.stored import KeyedTable, StoredTable, checksum

HISTORY_LABEL = "history"
_PROFILE_KEY = ["group_id", "movie_id"]


def iter_batches(
    history_df: DataFrame, updates_df: DataFrame
) -> Iterator[tuple[DataFrame, str]]:
    """Yield ``(batch_df, label)`` for the history, then for each ``batch_no`` in ascending order."""
    yield history_df, f"{HISTORY_LABEL}-{history_df.agg(checksum(history_df)).first()[0]}"
    for batch_no, digest in sorted(
        updates_df.groupBy("batch_no").agg(checksum(history_df)).collect()
    ):
        batch_df = updates_df.filter(F.col("batch_no") == batch_no).select(
            history_df.columns
        )
        yield batch_df, f"batch{batch_no}-{digest}"


def _parse_batch_label(label: str) -> str:
    return label.rpartition("-")[0] or label


def _get_applied_labels(table: StoredTable, batch_name: str) -> list[str]:
    """Return the labels under which a batch has been applied to the table, oldest first."""
    return [
        r.label
        for r in table.folder.revisions()
        if _parse_batch_label(r.label) == batch_name
    ]


class CurrentRatings:
    """Maintains the latest rating per user and movie, with a quarantine table for invalid rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/current_ratings", RATING_KEY, RATING_PRECEDENCE
        )
        self.quarantine = StoredTable(spark, f"{base_dir}/quarantine")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Upsert one batch. A late-arriving older rating never overwrites a newer one."""
        is_valid = is_valid_rating()
        batch_name = _parse_batch_label(label)
        audit_cols = {"delivery": F.lit(batch_name), "reason": invalid_rating_reason()}
        invalid_df = batch_df.filter(~is_valid).withColumns(audit_cols)
        for applied_label in _get_applied_labels(self.quarantine, batch_name):
            invalid_df = invalid_df.exceptAll(self.quarantine.changes(applied_label))
        self.quarantine.add(invalid_df, label)
        self.table.add(get_latest_ratings(batch_df.filter(is_valid)), label)

    def read(self) -> DataFrame:
        """Return the current ratings as ``user_id, movie_id, rating, rated_at``."""
        return self.table.read()


class CurrentProfiles:
    """Maintains each group's mean current rating per movie, assuming fixed group membership."""

    def __init__(self, spark: SparkSession, base_dir: str, members_df: DataFrame):
        self.members = members_df
        self.votes = KeyedTable(
            spark,
            f"{base_dir}/votes",
            RATING_KEY,
            RATING_PRECEDENCE,
            cluster_by="group_id",
        )
        self.table = KeyedTable(spark, f"{base_dir}/profiles", _PROFILE_KEY)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Upsert one batch of ratings, then recompute only the affected profiles."""
        if self.table.has(label):
            return
        ratings_df = with_group_id(batch_df.filter(is_valid_rating()), self.members)
        self.votes.add(get_latest_ratings(ratings_df), label)
        affected_keys_df = self.votes.changes(label).select(_PROFILE_KEY).distinct()
        current_df = self.votes.read(
            affected_keys_df if self.table.exists() else None, screen=True
        )
        profiles_df = current_df.groupBy(_PROFILE_KEY).agg(
            F.avg("rating").alias("rating"), F.count("*").alias("n_raters")
        )
        self.table.add(profiles_df, label)

    def read(self) -> DataFrame:
        """Return the profiles with ``previous_rating``, the mean over the history batch only."""
        history_df = self.votes.changes(
            _get_applied_labels(self.votes, HISTORY_LABEL)[-1]
        )
        previous_df = history_df.groupBy(_PROFILE_KEY).agg(
            F.avg("rating").alias("previous_rating")
        )
        return self.table.read().join(previous_df, _PROFILE_KEY, "left")
