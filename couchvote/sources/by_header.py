"""Read CSV files with any name and column order, resolving columns from each file's header.

Invalid lines are flagged with a ``reason`` rather than dropped.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.functions.columns import invalid_rating_reason
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import create_literal_df, materialize
from couchvote.sources.csv_files import (
    MOVIES,
    ORDERED_MAPPING,
    RATINGS,
    Layout,
    resolve_current_path,
)
from couchvote.sources.records import read_records

# Columns reported for each rejected line.
REPORT_COLUMNS = ["file_name", "line_text", "reason"]

_MAX_HEADERS = 1000
# Matches a comma and the next field: either quoted (inner quotes doubled) or up to the next comma.
_NEXT_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _places(header: str, file_name: str, layout: Layout) -> tuple[str, int, list[int]]:
    """Return the header, its column count and each layout field's position (-1 if missing)."""
    column_names = [name.strip() for name in next(csv.reader([header]))]
    for field in layout.fields:
        if column_names.count(field.header) not in ({1} if field.required else {0, 1}):
            raise ValueError(
                f"the header of {file_name} must name {field.header} once: {header!r}"
            )
    positions = [
        column_names.index(f.header) if f.header in column_names else -1
        for f in layout.fields
    ]
    return header, len(column_names), positions


def _with_column_positions(
    lines: DataFrame, file_headers: DataFrame, layout: Layout
) -> DataFrame:
    """Add ``header, n_columns, places`` to each line, given every file's ``file_name, header``."""
    distinct_headers = (
        file_headers.groupBy("header").agg(F.min("file_name")).take(_MAX_HEADERS + 1)
    )
    parsed_headers = [_places(*row, layout) for row in distinct_headers]
    if len(parsed_headers) > _MAX_HEADERS:
        raise ValueError(f"the files have more than {_MAX_HEADERS} different headers")
    if len(parsed_headers) == 1:
        literals = map(F.lit, parsed_headers[0])
        return lines.withColumns(
            dict(zip(("header", "n_columns", "places"), literals, strict=True))
        )
    schema = "header string, n_columns int, places array<int>"
    file_headers = file_headers.join(
        F.broadcast(create_literal_df(lines.sparkSession, parsed_headers, schema)),
        "header",
    )
    return skew_aware_join(lines, materialize(file_headers), "file_name")


def _unquote(field: Column) -> Column:
    """Unquote a CSV field. An empty field becomes null, and a quoted empty one an empty string."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(r'(?s)\A".*"\z'), unescaped).when(field != "", field)


def _parse_typed_columns(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines with known column positions into the layout's columns and ``REPORT_COLUMNS``."""
    line = F.col("line_text")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_NEXT_FIELD_PATTERN)
    )
    has_quotes = line.contains('"')
    fields = F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )
    # Wrap the split in a generator so that downstream filters do not re-evaluate it.
    tokenized = lines.withColumn("fields", F.explode(F.array(fields)))
    field_count_matches = F.size("fields") == F.col("n_columns")
    typed_cols = []
    for i, field in enumerate(layout.fields):
        raw_value = F.get("fields", F.col("places")[i])
        has_value = field_count_matches & ((raw_value != "") | has_quotes)
        typed_cols.append(
            F.when(has_value, raw_value.try_cast(field.type)).alias(field.name)
        )
    reason = F.when(~field_count_matches, "wrong_field_count").alias("reason")
    return tokenized.select(*typed_cols, "file_name", "line_text", reason)


def read_by_header(
    spark: SparkSession, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read every non-header line into the layout's numeric columns and ``REPORT_COLUMNS``.

    Each path is a file, a directory or an output of ``write_csv``. Unknown columns are ignored,
    and a missing required column raises ``ValueError``. Values that cannot be cast are null, as
    are all values of a line whose field count differs from the header's.
    """
    lines = spark.read.text(
        [resolve_current_path(spark, path) for path in paths]
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("is_opening"),
        F.col("value").alias("line_text"),
    )
    # A file's first split is read in order by a single task, so its lowest id is the header.
    first_split_lines = lines.filter("is_opening").withColumn(
        "number", F.monotonically_increasing_id()
    )
    # Aggregate only the ids, since aggregating a string would make Spark sort the whole split.
    header_ids = (
        first_split_lines.groupBy("file_name")
        .agg(F.min("number").alias("number"))
        .select("number")
    )
    header_lines = first_split_lines.join(
        F.broadcast(header_ids), "number", "left_semi"
    )
    file_headers = materialize(
        header_lines.selectExpr("file_name", "line_text AS header")
    )
    return _parse_typed_columns(
        _with_column_positions(lines, file_headers, layout).filter(
            "line_text <> header"
        ),
        layout,
    )


def catalog_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read catalog records, skipping headers and blanks. ``reason`` is null for a valid movie.

    Paths and headers are handled as in ``read_by_header``. Titles and genres are preserved
    exactly, including quoted line breaks, and large files are still read in parallel.
    """
    records = read_records(spark, [resolve_current_path(spark, path) for path in paths])
    file_headers = records.filter("record_no = 0").selectExpr(
        "file_name", "line_text AS header"
    )
    data_records = _with_column_positions(
        records.filter("record_no > 0 AND line_text <> ''"), file_headers, MOVIES
    )
    reason = F.coalesce("reason", F.when(F.isnull("movie_id"), "bad_movie_id"))
    return _parse_typed_columns(data_records, MOVIES).withColumn("reason", reason)


def rating_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and validate rating files. ``reason`` is null for a valid rating."""
    lines = read_by_header(spark, paths, RATINGS)
    return lines.withColumn("reason", F.coalesce("reason", invalid_rating_reason()))


def mapping_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and validate mapping files. ``reason`` is null for the one line accepted per user.

    Among duplicates, the line with the lowest group id and position is accepted. Without
    ``memberPos``, every position defaults to 0, which orders members by ``user_id``.
    """
    invalid_id_reason = F.when(F.isnull("user_id"), "bad_user_id").when(
        F.isnull("group_id"), "bad_group_id"
    )
    lines = read_by_header(spark, paths, ORDERED_MAPPING).fillna({"member_pos": 0})
    lines = lines.withColumn("reason", F.coalesce("reason", invalid_id_reason))
    lines = materialize(lines.withColumn("id", F.monotonically_increasing_id()))
    first_id = F.min_by("id", F.struct("group_id", "member_pos", "id")).alias(
        "first_id"
    )
    user_counts = (
        lines.filter("reason IS NULL")
        .groupBy("user_id")
        .agg(F.count("*").alias("n"), first_id)
    )
    duplicate_users = materialize(user_counts.filter("n > 1"))
    is_duplicate = F.col("id") != F.col("first_id")
    joined = skew_aware_join(
        lines, duplicate_users.hint("shuffle_hash"), "user_id", "left"
    )
    reason = F.coalesce("reason", F.when(is_duplicate, "user_mapped_twice"))
    return joined.withColumn("reason", reason).select(
        *ORDERED_MAPPING.names, *REPORT_COLUMNS
    )
