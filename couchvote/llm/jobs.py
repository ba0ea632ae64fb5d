"""Job entry points that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.llm import quality_classifier, quality_rules
from couchvote.llm.clustering import KMeansConfig, cluster_vectors
from couchvote.llm.decontamination import mark_leaks
from couchvote.llm.fingerprints import N_CELLS, compare_fingerprints, fingerprint
from couchvote.llm.hard_negatives import mine_hard_negatives
from couchvote.llm.language import identify_languages, fit_language_filters
from couchvote.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    list_templates,
)
from couchvote.llm.near_duplicates import group_near_duplicates
from couchvote.llm.packing import MAX_SEQUENCE_LENGTH, chunk_documents, pack_chunks
from couchvote.llm.texts import whole_text
from couchvote.llm.token_counts import count_tokens
from couchvote.llm.token_files import read_token_files, write_token_files
from couchvote.llm.tokens import BroadcastTokenizer
from couchvote.llm.url_filter import classify_urls
from couchvote.runtime import (
    materialize,
    resolve_output_dir,
    scratch_scope,
    repartition_if_small,
)
from couchvote.sources.stored import StoredTable

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
}
_BOILERPLATE_CONFIG = TemplateConfig(count_copies=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and apply thresholds by language and source."""
    signals = materialize(
        quality_rules.measure(_read_documents(spark, data_dir)).drop("text")
    )
    thresholds = quality_rules.derive_thresholds(quality_rules.sketch_signals(signals))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.apply_thresholds(signals, thresholds)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for quality and toxicity, marking good, non-toxic ones as ``kept``.

    A score of exactly 0.5, which every document gets when there are no labels, passes both checks.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "size_class", F.floor(F.log2("n_chars"))
    )
    labels = read_table(spark, data_dir, "labels")
    with scratch_scope(spark) as keep:
        features = materialize(
            quality_classifier.describe(docs, ["source", "lang", "size_class"])
        )
        classifiers = {
            f"{target}_score": quality_classifier.co_train(features, labels, target)
            for target in ("quality", "toxic")
        }
        scored = quality_classifier.score(features, classifiers)
        scored = keep(scored.drop("text_hash", *quality_classifier.VIEWS))
    is_good = F.col("quality_score") >= 0.5
    is_toxic = F.col("toxic_score") > 0.5
    return scored.withColumns(
        {"good": is_good, "toxic": is_toxic, "kept": is_good & ~is_toxic}
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.85 or more."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents from each document's text."""
    cleaned = drop_recurring_lines(
        _read_documents(spark, data_dir)["doc_id", "text"], _BOILERPLATE_CONFIG
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def list_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recurring line templates, with ``<*>`` for their variable fields."""
    return list_templates(_read_documents(spark, data_dir), _BOILERPLATE_CONFIG)


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matching items and spans.

    The members of every item set referenced in the result are written to ``<output>/item_sets``.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    flagged, item_sets = mark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    StoredTable(spark, f"{resolve_output_dir(spark, output)}/item_sets").replace(
        item_sets
    )
    return flagged.select("doc_id", "contaminated", "spans", "leaks", "phrases")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = chunk_documents(
        _read_documents(spark, data_dir), BroadcastTokenizer(spark, tokenizer)
    )
    return pack_chunks(
        chunks.select("doc_id", "piece", "start", "length", _ids_checksum())
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the maximum sequence length."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), BroadcastTokenizer(spark, tokenizer)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(whole_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_SEQUENCE_LENGTH).alias("over_limit"),
    )


def apply_blocklist(spark: SparkSession, data_dir: str, blocklist: str) -> DataFrame:
    """Check each page's URL against ``blocklist``, a path to text files with one URL per line."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.read.text(blocklist).toDF("url"))[
        "page_id", "url", "verdict"
    ]


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files and return each document's offset and checksum."""
    output_dir = resolve_output_dir(spark, output)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, BroadcastTokenizer(spark, tokenizer), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 64, n_clusters: int = 16
) -> DataFrame:
    """Cluster the valid vectors, adding per-cluster and total inertia and a centroid digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    assignments, clusters = cluster_vectors(
        vectors, KMeansConfig(dimensions, n_clusters)
    )
    (total_inertia,) = clusters.agg(F.sum("inertia")).first()
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("bigint").alias("inertia"),
        F.expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    enriched = assignments.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select("vec_id", "cluster", "distance", *cluster_stats.columns[1:])


def fingerprint_documents(
    spark: SparkSession, data_dir: str, n_cells: int = N_CELLS
) -> DataFrame:
    """Compute a fingerprint of each document for comparison with later versions."""
    return fingerprint(_read_documents(spark, data_dir), n_cells).select(
        "doc_id", "fingerprint"
    )


def find_changed_documents(
    spark: SparkSession, data_dir: str, fingerprints: str, n_cells: int = N_CELLS
) -> DataFrame:
    """Return documents that differ from their saved ``fingerprints``, with the changed paragraphs.

    New and deleted documents are compared with an empty text. The changes are null when there
    are too many to decode with ``n_cells``.
    """
    previous = spark.read.parquet(fingerprints).selectExpr(
        "doc_id", "fingerprint AS earlier"
    )
    joined = fingerprint_documents(spark, data_dir, n_cells).join(
        previous, "doc_id", "full"
    )
    changed = joined.filter("fingerprint IS DISTINCT FROM earlier")
    return compare_fingerprints(changed, "earlier", "fingerprint", n_cells).drop(
        "earlier"
    )


def mine_training_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(vectors, F.col("vec_id") % anchor_every == 0)
