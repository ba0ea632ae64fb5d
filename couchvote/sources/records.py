"""Split CSV files into records in parallel, with support for multiline quoted fields.

A line break ends a record unless it is inside a quoted field, which depends on all preceding input.
Each line's final quote state is therefore computed for both initial states: outside quotes and
inside them. Most lines preserve or flip the state, depending on the parity of their quotes. Prefix
sums of the flips give the same two results for each file split, and prefix sums over the splits
give each split's actual initial state. A quote in the middle of an unquoted field has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize, scratch_scope

# Matches zero or more complete fields followed by an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_SPLIT_KEY = ["file_name", "split"]


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``if_closed`` and ``if_open`` with the cumulative state over ``window``."""
    if_closed, if_open, flips = map(F.col, ("if_closed", "if_open", "flips"))
    flips_df = df.withColumn("flips", F.count_if(if_closed & ~if_open).over(window))
    # A row with the same final state for both initial states resets the running parity.
    last_reset = F.last(
        F.when(if_closed == if_open, if_open.cast("int") + flips), True
    ).over(window)
    end_states = (
        (F.coalesce(last_reset, F.lit(start)) + flips) % 2 == 1 for start in (0, 1)
    )
    return flips_df.withColumns(
        dict(zip(("if_closed", "if_open"), end_states, strict=True))
    )


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines, flagging whether each ends inside quotes for both initial split states."""
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        # A single task reads each split sequentially, so this ID preserves line order within it.
        F.monotonically_increasing_id().alias("number"),
        "value",
        F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("if_closed"),
        F.concat(F.lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("if_open"),
    )
    return _accumulate_quote_state(
        lines_df, Window.partitionBy(_SPLIT_KEY).orderBy("number")
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, record offset and truncation flag (``cut``)."""
    file_window = Window.partitionBy("file_name").orderBy("split")
    state_cols = ("if_closed", "if_open")
    summary_df = lines_df.groupBy(_SPLIT_KEY).agg(
        *(F.max_by(name, "number").alias(name) for name in state_cols),
        *(F.count_if(~F.col(name)).alias(f"n_records_{name}") for name in state_cols),
    )
    n_records = F.expr("if(starts_open, n_records_if_open, n_records_if_closed)")
    is_truncated = F.lead("split").over(file_window).isNull() & F.col("if_closed")
    return (
        _accumulate_quote_state(summary_df, file_window)
        .withColumn("starts_open", F.lag("if_closed", default=False).over(file_window))
        .withColumn("records_before", F.sum(n_records).over(file_window) - n_records)
        .select(*_SPLIT_KEY, "starts_open", "records_before", is_truncated.alias("cut"))
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a materialized table of ``file_name, record_no, line_text``, numbered from 0.

    Record terminators (LF or CRLF) and the byte order mark are stripped. A file that ends inside a
    quoted field raises ``ValueError``. No task holds more than one split's lines.
    """
    with scratch_scope(spark) as materialize_result:
        lines_df = materialize(_lines(spark, paths))
        splits_df = materialize(_summarize_splits(lines_df))
        if truncated_split := splits_df.filter("cut").first():
            raise ValueError(f"{truncated_split.file_name} ends within a quoted field")
        is_end = F.expr("int(NOT if(starts_open, if_open, if_closed))")
        local_index = (
            F.sum(is_end).over(Window.partitionBy(_SPLIT_KEY).orderBy("number"))
            - is_end
        )
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("split", "number", "value"))
        )["value"]
        return materialize_result(
            skew_aware_join(lines_df, splits_df, _SPLIT_KEY)
            .withColumn("record_no", F.col("records_before") + local_index)
            .groupBy("file_name", "record_no")
            .agg(
                F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "").alias(
                    "line_text"
                )
            )
        )
