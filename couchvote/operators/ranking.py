"""Skew-aware ranking and row numbering that never sorts a hot key in a single task.

The rows of a hot key are range-partitioned into *buckets* (the ``_band`` column). Each bucket is
sorted independently and offset by the row count of earlier buckets. Other keys have one bucket,
so all rows pass through one window and one shuffle. There are a few buckets per task in total,
which bounds the broadcast tables of bucket boundaries and sizes.

Inputs are read more than once, so materialize expensive ones. Keys must not be null.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couchvote.functions.columns import deterministic_uniform
from couchvote.operators.skew import HotKeys, find_hot_keys
from couchvote.runtime import create_literal_df, materialize, get_task_count

# Duplicate rows are re-expanded in chunks of at most this size, which can be spread across tasks.
_COPIES_PER_CHUNK = 10_000


def order_by_score_desc(score_col: str = "score") -> list[Column]:
    """Return the sort order of all recommendation lists: score descending, movie id ascending."""
    return [F.desc(score_col), F.asc("movie_id")]


def validate_list_length(n: int | Column) -> None:
    """Raise ``ValueError`` if a fixed list length is less than one."""
    if isinstance(n, int) and n < 1:
        raise ValueError(f"a list must have room for at least one entry, not {n}")


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int | Column,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column ``rank``.

    For a fixed ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the
    limit to every partition before the shuffle, so hot keys do not cause skew.
    """
    validate_list_length(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def with_fractional_rank(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a one-based rank per key by ascending ``value_col``; ties get their average rank."""
    hot_keys = find_hot_keys(df, by)
    bucketed = _with_bucket_sizes(
        _with_quantile_buckets(df, hot_keys, value_col), hot_keys
    )
    # A single-value bucket needs no sorting, so it can be salted across tasks, whatever its size.
    is_tied = F.col("_band") % 2 == 1
    salt = (
        F.when(is_tied, F.spark_partition_id()).otherwise(0) if hot_keys else F.lit(0)
    )
    window = Window.partitionBy(*by, "_band", "_salt").orderBy(value_col)
    # The default frame ends at the last tied row, so this averages the first and last position.
    avg_rank = (F.rank().over(window) + F.count("*").over(window)) / 2
    bucket_rank = F.when(is_tied, (F.col("_band_rows") + 1) / 2).otherwise(avg_rank)
    salted = bucketed.withColumn("_salt", salt)
    return salted.select(
        *df.columns, (F.col("_rows_before") + bucket_rank).alias(output_col)
    )


def with_sorted_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's zero-based global ``position`` by ``order_by``, and the total ``n_rows``.

    The first column of ``order_by`` must be numeric and not heavily skewed.
    """
    global_key = find_hot_keys(df, [])
    bucketed = _with_bucket_sizes(
        _with_quantile_buckets(df, global_key, order_by[0]), global_key
    )
    return _number_bucketed_rows(bucketed, global_key, order_by).select(
        *df.columns, "position", "n_rows"
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a one-based row number per key by ascending ``value_col``, which must have no ties."""
    return with_fractional_rank(df, by, value_col, output_col).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def with_shuffled_position(
    df: DataFrame, id_cols: Sequence[str], seed: int, purpose: str
) -> DataFrame:
    """Like ``with_sorted_position``, in a random order determined by the seed and ``id_cols``."""
    global_key = find_hot_keys(df, [])
    bucketed = _with_bucket_sizes(
        _with_random_buckets(df, global_key, id_cols, seed, purpose), global_key
    )
    numbered = _number_bucketed_rows(bucketed, global_key, ["_draw", *id_cols])
    return numbered.select(*df.columns, "position", "n_rows")


def assign_random_splits(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    output_col: str,
    split_fn: Callable[[Column, Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Randomly divide the rows of each key, or the whole table, into a few splits of exact sizes.

    ``output_col`` is ``split_fn(position, n_rows)``, which must give each split a contiguous range
    of positions. A bucket that falls within one split is labeled in place, so for a hot key only
    the few buckets at split boundaries are shuffled and sorted. For a whole table this runs
    eagerly, once, and the result is as cheap to reread as ``df``.
    """
    hot_keys = find_hot_keys(df, by)
    bucketed = _with_bucket_sizes(
        _with_random_buckets(df, hot_keys, id_cols, seed, output_col), hot_keys
    )
    offset = F.col("_rows_before")
    n_rows = F.col("_key_rows")
    first_split = split_fn(offset, n_rows)
    last_split = split_fn(offset + F.col("_band_rows") - 1, n_rows)
    is_single_split = n_rows.isNotNull() & (first_split == last_split)
    numbered = _number_bucketed_rows(
        bucketed.filter(~is_single_split), hot_keys, ["_draw", *id_cols]
    )
    row_split = split_fn(F.col("position"), F.col("n_rows"))
    single_split_rows = bucketed.filter(is_single_split).select(
        *df.columns, first_split.alias(output_col)
    )
    splits = single_split_rows.union(numbered.select(*df.columns, row_split))
    return (
        splits
        if by
        else _assign_splits_by_draw(
            df, splits, output_col, deterministic_uniform(seed, output_col, *id_cols)
        )
    )


def _assign_splits_by_draw(
    df: DataFrame, splits: DataFrame, output_col: str, draw: Column
) -> DataFrame:
    """Reproduce ``splits`` from thresholds on the random ``draw``, or return it if that fails."""
    ranges = sorted(
        splits.groupBy(output_col).agg(F.min(draw), F.max(draw)).collect(),
        key=itemgetter(1),
    )
    if not ranges or any(prev[2] >= curr[1] for prev, curr in pairwise(ranges)):
        return splits
    labels = F.array(*(F.lit(label) for label, *_ in ranges))
    split_index = sum(
        ((draw >= min_draw).cast("int") for _, min_draw, _ in ranges[1:]), F.lit(0)
    )
    return df.select(
        "*",
        F.get(labels, split_index).cast(splits.schema[-1].dataType).alias(output_col),
    )


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy_no`` that distinguishes duplicate rows, regardless of row order.

    The distinct rows are materialized with their counts, so the result is cheap to reread.
    """
    counts = materialize(df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_last")))
    last_copy = F.col("_last")
    chunk_start = F.col("_first")
    chunks = counts.filter(last_copy < _COPIES_PER_CHUNK).withColumn("_first", F.lit(0))
    hot_rows = counts.filter(last_copy >= _COPIES_PER_CHUNK)
    if hot_rows.count():
        chunk_starts = F.explode(
            F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_CHUNK))
        )
        hot_chunks = hot_rows.withColumn("_first", chunk_starts)
        chunks = chunks.union(
            hot_chunks.repartition(get_task_count(df.sparkSession), *hot_chunks.columns)
        )
    copy_no = F.explode(
        F.sequence(chunk_start, F.least(last_copy, chunk_start + _COPIES_PER_CHUNK - 1))
    )
    return chunks.select(*df.columns, copy_no.alias("copy_no"))


def _double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal in a single JVM call; ``lit`` makes several calls per value."""
    elements_sql = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def _build_key_schema(hot_keys: HotKeys, columns_ddl: str) -> str:
    return "".join(f"{key} bigint, " for key in hot_keys.keys) + columns_ddl


def _with_random_buckets(
    df: DataFrame, hot_keys: HotKeys, id_cols: Sequence[str], seed: int, purpose: str
) -> DataFrame:
    """Add a uniform random ``_draw`` and its bucket ``_band``, without computing quantiles."""
    randomized = df.withColumn("_draw", deterministic_uniform(seed, purpose, *id_cols))
    return randomized.withColumn(
        "_band", (F.col("_draw") * hot_keys.n_pieces).cast("int")
    )


def _with_quantile_buckets(
    df: DataFrame, hot_keys: HotKeys, value_col: str
) -> DataFrame:
    """Add the bucket id ``_band``: even between two of the key's boundaries, odd exactly on one.

    The boundaries are quantiles, so any value too frequent for a single task is among them.
    """
    if not hot_keys:
        return df.withColumn("_band", F.lit(0))
    max_buckets = max(hot_keys.pieces.values())
    probabilities = _double_array_literal(i / max_buckets for i in range(max_buckets))
    quantile_rows = (
        df.filter(hot_keys.is_hot)
        .groupBy(*hot_keys.keys, hot_keys.n_pieces.alias("_pieces"))
        .agg(
            F.percentile_approx(
                F.col(value_col).cast("double"), probabilities, 10 * max_buckets
            )
        )
        .collect()
    )
    boundaries = [
        (
            *key,
            sorted(
                {quantiles[i * max_buckets // n_buckets] for i in range(1, n_buckets)}
            ),
        )
        for *key, n_buckets, quantiles in quantile_rows
    ]
    if hot_keys.keys:
        boundaries_df = create_literal_df(
            df.sparkSession,
            boundaries,
            _build_key_schema(hot_keys, "_cuts array<double>"),
        )
        search_df = df.join(F.broadcast(boundaries_df), list(hot_keys.keys), "left")
    else:
        search_df = df.withColumn(
            "_cuts", _double_array_literal(boundaries[0][-1] if boundaries else [])
        )

    # Binary search for the number of boundaries below the value.
    n_below = F.col("_below")
    search_df = search_df.withColumn("_below", F.lit(0))
    for step in (2**power for power in reversed(range(max_buckets.bit_length()))):
        is_above = F.get("_cuts", n_below + step - 1) < F.col(value_col)
        search_df = search_df.withColumn(
            "_below", F.when(is_above, n_below + step).otherwise(n_below)
        )
    is_on_boundary = F.get("_cuts", n_below).eqNullSafe(F.col(value_col))
    return search_df.select(
        *df.columns, (2 * n_below + is_on_boundary.cast("int")).alias("_band")
    )


def _with_bucket_sizes(bucketed: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``_rows_before`` and, for hot keys only, ``_band_rows`` and ``_key_rows``."""
    if not hot_keys:
        null_count = F.lit(None).cast("bigint")
        zero_offset = F.lit(0).cast("bigint")
        return bucketed.withColumns(
            {
                "_rows_before": zero_offset,
                "_band_rows": null_count,
                "_key_rows": null_count,
            }
        )
    bucket_cols = [*hot_keys.keys, "_band"]
    running_totals, sizes = Counter(), []
    for *key, bucket, n_rows in sorted(
        bucketed.filter(hot_keys.is_hot).groupBy(bucket_cols).count().collect()
    ):
        sizes.append((tuple(key), bucket, running_totals[tuple(key)], n_rows))
        running_totals[tuple(key)] += n_rows
    sizes_df = create_literal_df(
        bucketed.sparkSession,
        [(*key, *bucket_stats, running_totals[key]) for key, *bucket_stats in sizes],
        _build_key_schema(
            hot_keys,
            "_band int, _rows_before bigint, _band_rows bigint, _key_rows bigint",
        ),
    )
    return bucketed.join(F.broadcast(sizes_df), bucket_cols, "left").fillna(
        {"_rows_before": 0}
    )


def _number_bucketed_rows(
    bucketed: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*hot_keys.keys, "_band").orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = F.coalesce("_key_rows", F.count("*").over(unbounded_window))
    return bucketed.withColumns(
        {
            "position": F.col("_rows_before") + F.row_number().over(window) - 1,
            "n_rows": n_rows if hot_keys.keys else F.col("_key_rows"),
        }
    )
