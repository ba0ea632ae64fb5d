"""Hot key detection and skew-aware joins.

A shared guest account or an open club can account for a third of a table. Hot key detection only
affects how rows are partitioned across tasks; it never changes a result.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from couchvote.functions.columns import explode_buckets
from couchvote.runtime import is_broadcastable, get_task_count

# Session config: a key with at most this many rows is not worth the extra passes of a split sort.
# Salting a join needs no extra passes, so it uses a fraction of this threshold.
MIN_HOT_ROWS_SETTING = "spark.couchvote.minHotKeyRows"
_MIN_HOT_ROWS = 50_000
_JOIN_SKEW_FRACTION = 1 / 25

# Each split of a hot key is this many times smaller than the average number of rows per task.
_SPLITS_PER_TASK = 4
# With few tasks, smaller splits even out hash collisions. The upper bound limits the hot key list.
_MIN_TASKS, _MAX_TASKS = 32, 8_192
# Keys are counted in a sample sized to contain about this many rows of the smallest hot key.
_SAMPLES_PER_HOT_KEY = 25


def _hash_keys(keys: Sequence[str]) -> Column:
    return (
        F.xxhash64(*(F.col(key).cast("bigint") for key in keys)) if keys else F.lit(0)
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ID columns ``keys``, as a mapping from key hash to split count."""

    keys: Sequence[str]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return _hash_keys(self.keys).isin(list(self.pieces))

    @property
    def n_pieces(self) -> Column:
        """The number of splits for a row's key, or 1 if the key is not hot."""
        if not self:
            return F.lit(1)
        splits = F.create_map(
            *(F.lit(value) for entry in self.pieces.items() for value in entry)
        )
        return F.when(self.is_hot, splits[_hash_keys(self.keys)]).otherwise(1)


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: float | None = None
) -> HotKeys:
    """Find the keys in ``df`` whose row count exceeds the target split size.

    There are a few splits per task, which bounds the number of hot keys for any input.
    Without key columns the whole table is one hot key. Counts are exact if ``min_rows`` is 0.
    """
    spark = df.sparkSession
    n_splits = _SPLITS_PER_TASK * min(
        max(get_task_count(spark), _MIN_TASKS), _MAX_TASKS
    )
    if not keys:
        return HotKeys(keys, {0: n_splits})
    if min_rows is None:
        min_rows = _get_min_hot_rows(spark)
    fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
    top_counts = (
        df.select(_hash_keys(keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(F.col("count") > min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(n_splits + 1)
    )
    counts = dict(top_counts)
    split_size = counts.pop(None, 0) / n_splits
    return HotKeys(
        keys, {key: ceil(n / split_size) for key, n in counts.items() if n > split_size}
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table with few rows per key.

    ``how`` is ``inner`` or one of the left joins. ``lookup`` is broadcast if it is within the
    session's broadcast threshold. Otherwise hot keys are salted, and only their rows in ``lookup``
    are replicated. Hot keys are detected on the integer key columns, using ``like`` instead of
    ``df`` if given. A stream needs ``like`` because it cannot be counted in advance.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    reference_df = df if like is None else like
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    hot_keys = None
    integer_keys = [name for name in keys if name in integer_cols]
    if (
        integer_keys
        and not reference_df.isStreaming
        and not is_broadcastable(reference_df)
    ):
        min_rows = _JOIN_SKEW_FRACTION * _get_min_hot_rows(df.sparkSession)
        hot_keys = find_hot_keys(reference_df, integer_keys, min_rows)
    if not hot_keys:
        return df.join(lookup, keys, how)
    # Hashing the partition ID also spreads duplicate rows, and it is stable across task retries.
    id_cols = [name for name in integer_cols if name.endswith("_id")]
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *id_cols), hot_keys.n_pieces)
    )
    replicated = lookup.withColumn("_salt", explode_buckets(hot_keys.n_pieces))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def deduplicate_stream(stream: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream by ``key`` or by all columns, however late a duplicate arrives.

    Streaming deduplication shuffles its input without a map-side combine. Duplicate rows within
    each Arrow batch are therefore dropped first, so that they cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)
