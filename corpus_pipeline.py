"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage reads the previous stage's output, and every stage except the last preserves the input
schema. See the operator docstrings for how nulls, ties and duplicate rows are handled.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.llm.decontamination import drop_leaks
from couchvote.llm.jobs import read_table
from couchvote.llm.language import identify_languages, fit_language_filters
from couchvote.llm.line_templates import TemplateConfig, drop_recurring_lines
from couchvote.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from couchvote.llm.packing import chunk_documents, pack_chunks
from couchvote.llm.tokens import BroadcastTokenizer
from couchvote.runtime import (
    build_session,
    resolve_output_dir,
    trigger_executor_gc,
    scratch_scope,
    repartition_if_small,
)
from couchvote.sources.stored import StoredTable, compute_file_version

MIN_LANGUAGE_SCORE = 0.3
BOILERPLATE = TemplateConfig()
NEAR_DUPLICATES = SimilarityConfig(threshold=0.8)


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all columns in a ``row`` struct to avoid name collisions."""
    return repartition_if_small(docs).select(
        "doc_id", "text", F.struct("*").alias("row")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    If no document has both a text and a ``lang``, there is no training data and all are kept.
    """
    trigger_executor_gc(spark)
    filters = fit_language_filters(repartition_if_small(docs))
    if not filters.languages:
        return docs
    scored_df = identify_languages(_nest_row(docs), filters)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each recurring line from all but its first document, and drop documents left blank.

    A group of near-duplicates counts as one document, so its members reach the next stage intact.
    If this stage does edit such a group, the next stage may no longer match its members, so those
    that still repeat a passage of an earlier member are dropped here.
    """
    duplicate_groups = group_near_duplicates(
        repartition_if_small(docs), NEAR_DUPLICATES
    )
    trigger_executor_gc(spark)
    cleaned_df = drop_recurring_lines(
        _nest_row(docs), BOILERPLATE, spare_first=True, groups=duplicate_groups
    )
    cleaned_df = cleaned_df.filter("NOT superseded")
    is_unchanged = F.size("dropped_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    return (
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row)
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest id in each group."""
    trigger_executor_gc(spark)
    return drop_near_duplicates(repartition_if_small(docs), NEAR_DUPLICATES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    trigger_executor_gc(spark)
    return drop_leaks(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a training sequence.

    Token ids are unsigned little-endian integers, 16 bits wide if the vocabulary size allows.
    """
    trigger_executor_gc(spark)
    tokenizer = BroadcastTokenizer(spark)
    return pack_chunks(
        chunk_documents(
            repartition_if_small(docs), tokenizer, dtype=tokenizer.narrowest_dtype()
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is written to the Parquet table ``<output>/<stage>`` and read back. Stages
    already completed for the same input files are skipped, so an interrupted run resumes on
    restart, while new documents or benchmark items cause every stage to rerun.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_dir(spark, output)
    source_version = compute_file_version(docs, read_table(spark, sf_dir, "benchmark"))
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        if not table.is_from(source_version):
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir), source_version)
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare documents for language-model training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the tables of all stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
