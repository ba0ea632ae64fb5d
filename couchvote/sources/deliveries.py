"""Strict ingestion of raw CSV lines: each is either parsed into typed values or quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.runtime import cached, repartition_if_small
from couchvote.sources.csv_files import DIALECT, Field, Layout
from couchvote.sources.stored import StoredTable

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The
# quantifiers are possessive, so long lines match in linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _split(record: Column, layout: Layout) -> Column:
    """Parse a well-formed record into a struct of strings, with null for empty fields."""
    csv_parsed = F.from_csv(
        record, ", ".join(f"{name} string" for name in layout.names), DIALECT
    )

    def extract_field(position: int) -> Column:
        field = F.regexp_extract(
            record, rf"\A(?:{_FIELD_PATTERN},){{{position}}}({_FIELD_PATTERN})", 1
        )
        unquoted = F.regexp_replace(field, r'\A"|"\z', "")
        return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))

    # Spark's CSV parser treats NUL and U+FFFF as sentinels and drops them, so fall back to regex.
    regex_parsed = F.struct(
        *(
            extract_field(position).alias(name)
            for position, name in enumerate(layout.names)
        )
    )
    return F.when(record.rlike(r"[\x00\uFFFF]"), regex_parsed).otherwise(csv_parsed)


def _is_invalid_field(field: Field, raw_value: Column) -> Column:
    is_valid = (
        F.lit(True) if field.pattern is None else _matches(raw_value, field.pattern)
    )
    if field.bounds:
        is_valid &= raw_value.try_cast(field.type).between(*field.bounds)
    return F.when(raw_value.isNull(), F.lit(field.required)).otherwise(~is_valid)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate the lines of one file type, skipping each file's header.

    Adds the layout's columns and ``reason``, which is null for a valid line. Spark's CSV parser
    tolerates stray quotes, extra fields and numbers such as ``1e0``, so the line structure and
    the format of each value are validated separately.
    """
    data_lines = lines.filter(
        (F.col("file_kind") == layout.kind) & (F.col("line_no") != 1)
    )
    record = F.col("record")
    tokenized = (
        repartition_if_small(data_lines)
        .withColumn("record", F.regexp_replace("line_text", r"\r\z", ""))
        .withColumn("values", _split(record, layout))
    )
    raw_values = {field: F.col("values")[field.name] for field in layout.fields}
    n_commas = len(layout.fields) - 1
    reason = (
        F.when(record.isNull() | (record == ""), "empty_line")
        .when(
            ~_matches(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
            "broken_quoting",
        )
        .when(
            ~_matches(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_commas}}}"),
            "wrong_field_count",
        )
    )
    for field, raw_value in raw_values.items():
        reason = reason.when(_is_invalid_field(field, raw_value), f"bad_{field.name}")
    typed_cols = [
        raw_value.try_cast(field.type).alias(field.name)
        for field, raw_value in raw_values.items()
    ]
    return tokenized.select(*lines.columns, *typed_cols, reason.alias("reason"))


class IngestionTables:
    """Routes ingested lines to the ``accepted`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, base_path: str, layout: Layout):
        self.layout = layout
        self.accepted = StoredTable(spark, f"{base_path}/accepted")
        self.quarantine = StoredTable(spark, f"{base_path}/quarantine")

    def add(self, lines: DataFrame, batch_label: str) -> None:
        """Append a batch idempotently: reusing a label writes only what an interrupted run missed."""
        with cached(parse_lines(lines, self.layout)) as parsed:
            for table, df in self._shares(parsed):
                table.add(df, batch_label)

    def load(self, lines: DataFrame) -> None:
        """Append the lines whose ``line_id`` has not already been loaded."""
        with cached(parse_lines(lines, self.layout)) as parsed:
            for table, df in self._shares(parsed):
                if table.exists():
                    df = df.join(table.read(), "line_id", "left_anti")
                table.add(df)

    def _shares(self, parsed: DataFrame) -> list[tuple[StoredTable, DataFrame]]:
        lineage_cols = ["line_id", "file_name", "line_no"]
        is_accepted = F.col("reason").isNull()
        return [
            (
                self.accepted,
                parsed.filter(is_accepted).select(*lineage_cols, *self.layout.names),
            ),
            (
                self.quarantine,
                parsed.filter(~is_accepted).select(
                    *lineage_cols, "line_text", "reason"
                ),
            ),
        ]
