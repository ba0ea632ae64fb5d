"""Parquet tables with atomic replace, append and upsert operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.functions.columns import exact_sum, hash_bucket
from couchvote.operators.bloom import build_filter, probe_filter
from couchvote.operators.ranking import top_n
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import is_broadcastable
from couchvote.sources.folders import Revision, RevisionFolder

# Label prefix of a full snapshot, which supersedes all earlier revisions.
_SNAPSHOT = "snapshot"
# Label of a compacted revision, which supersedes all upserts since the table's base revision.
_MERGED = "merged"
_REVISION, _PART = "_revision", "_part"

# Clustered tables are sorted by hash bucket and use small pages, so Parquet can skip most pages.
_N_PARTS = 4096
_PAGE_ROWS = 1000


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent row checksum, for use in labels."""
    row_hash = F.xxhash64(
        *(col for name in df.columns for col in (name, F.isnull(name)))
    )
    hash_sum = F.pmod(exact_sum(row_hash), F.lit(2**62)).cast("bigint")
    return F.concat_ws("_", F.count("*"), F.hex(hash_sum))


def compute_file_version(*dfs: DataFrame) -> str:
    """Return a checksum of the files scanned by ``dfs``, for use in labels. Reads only metadata."""
    file_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    files_df = reduce(DataFrame.union, (df.select(*file_cols) for df in dfs)).distinct()
    return files_df.agg(checksum(files_df)).first()[0]


def _prefilter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Bloom-filter ``df`` by ``ids_df`` without shuffling it. May keep false positives."""
    key_hash = F.xxhash64(*(F.col(name).cast("bigint") for name in ids_df.columns))
    probed_df = probe_filter(df, build_filter(ids_df, key_hash), key_hash, "_passes")
    return probed_df.filter("_passes").drop("_passes")


class StoredTable:
    """A table consisting of its latest snapshot and the revisions appended since."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = RevisionFolder(spark, path)
        self._reader = spark.read

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return self.folder.latest() is not None

    def has(self, label: str) -> bool:
        """Return whether a revision was committed under ``label``."""
        return self.folder.has(label)

    def replace(self, df: DataFrame, origin: str | None = None) -> None:
        """Replace the table's contents with ``df``. ``origin`` identifies the source data."""
        self._commit(f"{_SNAPSHOT}-{origin}" if origin else _SNAPSHOT, df)

    def is_from(self, origin: str) -> bool:
        """Return whether the latest revision is a snapshot built from ``origin``."""
        latest = self.folder.latest()
        return latest is not None and latest.label == f"{_SNAPSHOT}-{origin}"

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. Passing a ``label`` makes the write idempotent."""
        if label is None or not self.has(label):
            self._commit(label or "rows", df)

    def read(self) -> DataFrame:
        """Return the current version of the table. Later commits do not affect the result."""
        return self._scan(self._live_paths()).drop(_REVISION, _PART)

    def changes(self, label: str) -> DataFrame:
        """Return the rows written under ``label``, even if they have since been superseded."""
        paths = [
            revision.path
            for revision in self.folder.revisions()
            if revision.label == label
        ]
        return self._scan(paths).drop(_REVISION, _PART)

    def _commit(self, label: str, df: DataFrame) -> None:
        def write_revision(revision: Revision) -> None:
            versioned_df = df.withColumn(_REVISION, F.lit(revision.number))
            options = (
                {"parquet.page.row.count.limit": _PAGE_ROWS}
                if _PART in df.columns
                else {}
            )
            versioned_df.write.options(**options).parquet(revision.path)
            # Set the reader's schema so that later reads skip the schema inference job.
            self._reader.schema(versioned_df.schema)

        self.folder.commit(label, write_revision)

    def _live_paths(self) -> list[str]:
        revisions = self.folder.revisions()
        base = max(
            (r.number for r in revisions if r.label.split("-")[0] == _SNAPSHOT),
            default=0,
        )
        merged = max((r.number for r in revisions if r.label == _MERGED), default=0)
        return [
            r.path
            for r in revisions
            if r.number == base or r.number >= max(base, merged)
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"no such rows have been committed at {self.folder.path}"
            )
        return self._reader.parquet(*paths)


class KeyedTable(StoredTable):
    """A merge-on-read table with one current row per key.

    An upsert writes only the incoming rows, regardless of table size. Reads deduplicate by key,
    keeping the row with the highest ``precedence`` values (nulls lowest) and breaking ties by the
    latest revision. After ``max_revisions`` writes, the upserts are compacted into one revision to
    keep reads fast. The full table is rewritten only once the upserts reach half the base size.

    Rows are clustered by the ID column ``cluster_by``, so lookups of a few IDs skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_revisions: int = 32,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.max_revisions = max_revisions
        self.cluster_by = cluster_by

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys. A ``label`` makes the write idempotent."""
        super().add(df, label)
        base_path, *upsert_paths = self._live_paths()
        if len(upsert_paths) < self.max_revisions:
            return
        if 2 * self._scan(upsert_paths).count() < self._scan([base_path]).count():
            self._commit(
                _MERGED, self._winners(self._scan(upsert_paths)).drop(_REVISION, _PART)
            )
        else:
            self.replace(self.read())

    def read(self, ids_df: DataFrame | None = None, screen: bool = False) -> DataFrame:
        """Return the current rows, optionally filtered to the distinct IDs in ``ids_df``.

        If ``screen`` is set and ``ids_df`` is too large to broadcast, a Bloom filter removes most
        non-matching rows before the shuffle. This costs two extra scans of ``ids_df``.
        """
        paths = self._live_paths()
        df = self._scan(paths)
        columns = df.drop(_REVISION, _PART).columns
        if ids_df is not None:
            if self.cluster_by in ids_df.columns:
                buckets = ids_df.select(self._part()).distinct().collect()
                in_list = ", ".join(str(bucket) for (bucket,) in buckets)
                df = df.filter(f"{_PART} IN ({in_list or 'NULL'})")
            if screen and not is_broadcastable(ids_df):
                df = _prefilter_by_ids(df, ids_df)
            df = skew_aware_join(df, ids_df, ids_df.columns, "left_semi")
        if len(paths) == 1:
            return df.select(columns)
        upserted_keys = self._scan(paths[1:]).select(self.keys)
        if ids_df is not None or not is_broadcastable(upserted_keys):
            return self._winners(df).select(columns)
        # Broadcast the small set of upserted keys to avoid shuffling unchanged rows.
        unchanged_df = df.join(F.broadcast(upserted_keys), self.keys, "left_anti")
        changed_df = df.join(F.broadcast(upserted_keys), self.keys, "left_semi")
        return unchanged_df.union(self._winners(changed_df)).select(columns)

    def _part(self) -> Column:
        return hash_bucket(_N_PARTS, F.col(self.cluster_by).cast("bigint")).alias(_PART)

    def _commit(self, label: str, df: DataFrame) -> None:
        if self.cluster_by:
            # Unlike a plain repartition, rebalancing splits partitions skewed by a hot key.
            df = df.select("*", self._part()).hint("rebalance", _PART)
            df = df.sortWithinPartitions(_PART)
        super()._commit(label, df)

    def _winners(self, df: DataFrame) -> DataFrame:
        order_by = [F.desc_nulls_last(name) for name in (*self.precedence, _REVISION)]
        return top_n(df, self.keys, order_by, 1, rank="_place").drop("_place")
