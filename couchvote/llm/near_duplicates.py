"""Near-duplicate document grouping with HyperMinHash LSH, verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add
   no further work.
2. Nodes that match on a band of registers share an LSH *bucket*, and only those are compared.
   Nodes are grouped by local root (``home``), the smallest nearby node id, and large groups are
   partitioned into *cells* of bounded size. A few of a group's most central nodes, its *anchors*,
   are replicated to all of its cells.
3. Within each cell, a task estimates the similarity of nodes that share a bucket, verifies the
   candidate pairs, and returns one component label per node. Pairs are never materialized as rows.
4. A bucket that still spans multiple cells and labels is resolved in a single *tile*. Large
   buckets use one tile per pair of blocks instead, skipping blocks known to be connected.

A group of any size whose members are linked to an anchor is therefore resolved in linear time.
Only candidates that remain unlinked need quadratic work, which is spread over many bounded tasks.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.functions.columns import explode_buckets, hash_bucket
from couchvote.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    hash_integers,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from couchvote.llm.bloom import bloom_filtered_join
from couchvote.llm.components import connected_components
from couchvote.llm.hyperminhash import (
    N_REGISTERS,
    band_keys,
    estimate_jaccard,
    compute_sketches,
)
from couchvote.llm.shingles import ShingleSets, shingle_sets
from couchvote.llm.texts import with_computed_columns
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import frees_scratch, materialize, scratch_scope, get_task_count

# Fixed weight added to each node's shingle count. This also bounds the number of pairs per cell.
_NODE_WEIGHT = 2048
_N_ANCHORS = 8
# Each block is replicated to many tiles, so beyond this count blocks grow instead, up to this
# many times the cell capacity.
_SMALL_BLOCK_COUNT = 8
# Pairs are verified unless their estimate is this many standard errors below the threshold.
_N_STANDARD_ERRORS = 6
_DIGEST_COLUMNS = ["digest_low", "digest_high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    LSH bands are as long as possible while the false negative rate for a pair at the threshold
    stays within ``max_miss_rate``. ``cell_shingles`` controls task size and does not affect results.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    max_miss_rate: float = 1e-6
    cell_shingles: int = 2**19

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def registers_per_band(self) -> int:
        """Number of registers per LSH band. The defaults give 36 bands of 7 registers."""
        miss_rates = {
            n: (1 - self.threshold**n) ** (N_REGISTERS // n) for n in range(1, 33)
        }
        return max(
            (n for n, rate in miss_rates.items() if rate <= self.max_miss_rate),
            default=1,
        )

    @property
    def min_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified."""
        std_error = sqrt(self.threshold * (1 - self.threshold) / N_REGISTERS)
        return self.threshold - _N_STANDARD_ERRORS * std_error


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH bucket keys."""
    band_size = similarity.registers_per_band

    def compute_batch_signatures(texts: pa.Array) -> list:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        sizes = np.diff(offsets)
        digest = (
            segment_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, hash_integers(shingles))
        )
        # Smaller sets only reach the threshold when identical, which the digest already detects.
        needs_lsh = sizes / (sizes + 1) >= similarity.threshold
        keys = band_keys(compute_sketches(shingles, offsets)[needs_lsh], band_size)
        return [
            sizes,
            *digest,
            to_list_array(keys.ravel(), sizes_to_offsets(needs_lsh * keys.shape[1])),
        ]

    schema = "n_shingles bigint, digest_low bigint, digest_high bigint, buckets array<bigint>"
    return with_computed_columns(docs, compute_batch_signatures, schema).drop("text")


def _members(nodes: DataFrame) -> DataFrame:
    """Return ``node_id, n_shingles, bucket`` for the members of buckets with multiple nodes.

    Each row also has the bucket's minimum node id (``smallest``) and size (``n``).
    """
    memberships = nodes.select(
        "node_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_aggs = F.min("node_id").alias("smallest"), F.count("*").alias("n")
    shared_buckets = materialize(
        memberships.groupBy("bucket").agg(*bucket_aggs).filter("n > 1")
    )
    return bloom_filtered_join(memberships, F.col("bucket"), shared_buckets, "inner")


def _assign_local_roots(members: DataFrame) -> DataFrame:
    """Assign each node a local root (``home``) by following its smallest neighbour for two hops.

    ``n_mates`` is the total size of the node's buckets. The original of many near duplicates
    appears in all of their large buckets, so it has the highest value.
    """
    parents = members.groupBy("node_id").agg(
        F.min("smallest"), F.max("n_shingles"), F.sum("n")
    )
    parents = materialize(parents.toDF("node_id", "via", "n_shingles", "n_mates"))
    return skew_aware_join(
        parents, parents.selectExpr("node_id AS via", "via AS home"), "via"
    ).drop("via")


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _NODE_WEIGHT)


def _partition_by_weight(
    nodes: DataFrame,
    group_key: Column,
    output_col: str,
    capacity: int,
    max_growth: int = 1,
) -> DataFrame:
    """Hash-partition each group into ``n_parts`` partitions that weigh up to about ``capacity``.

    The partition id is written to ``output_col``. Once a group has ``max_growth`` partitions,
    they grow to ``max_growth`` times the capacity before more are added.
    """
    nodes = nodes.withColumn("family", group_key)
    load = _total_weight() / capacity
    n_parts = F.ceil(
        F.greatest(F.least(load, F.lit(max_growth)), load / max_growth)
    ).cast("int")
    large_groups = materialize(
        nodes.groupBy("family").agg(n_parts.alias("n_parts")).filter("n_parts > 1")
    )
    with_part_counts = skew_aware_join(nodes, large_groups, "family", "left").fillna(
        1, ["n_parts"]
    )
    return with_part_counts.withColumn(
        output_col, F.xxhash64("family", hash_bucket(F.col("n_parts"), "node_id"))
    )


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``node_id, shingles, registers, buckets`` from the texts of the given nodes only."""
    band_size = similarity.registers_per_band

    def compute_shingle_columns(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        registers = compute_sketches(shingles, offsets)
        row_offsets = np.arange(len(texts) + 1)
        matrices = registers, band_keys(registers, band_size)
        return [
            to_binary_array(shingles, offsets),
            *(to_binary_array(m, row_offsets * m.shape[1]) for m in matrices),
        ]

    texts = bloom_filtered_join(docs, F.col("doc_id"), nodes.select("node_id"), "inner")
    node_sets = with_computed_columns(
        texts.distinct(),
        compute_shingle_columns,
        "shingles binary, registers binary, buckets binary",
    )
    return (
        node_sets.filter(F.length("shingles") > 0)
        .drop("text")
        .withColumnRenamed("doc_id", "node_id")
    )


def _label_components(table: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component.

    Rows with the same ``label`` are already connected. Rows with the same ``side`` are not compared.
    """
    sets = ShingleSets(*from_binary_array(table["shingles"], np.uint64))
    sizes = sets.sizes
    threshold = Fraction(similarity.threshold).limit_denominator()
    registers = from_binary_array(table["registers"], np.uint16)[0].reshape(
        len(table), -1
    )
    buckets = from_binary_array(table["buckets"], np.int64)[0].reshape(len(table), -1)
    sides = table["side"].to_numpy()
    labels = np.unique_all(table["label"].to_numpy())
    roots = labels.indices[labels.inverse_indices]
    for i in range(1, len(table)):
        candidates = np.flatnonzero((roots[:i] != roots[i]) & (sides[:i] != sides[i]))
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = estimate_jaccard(
            registers[i], registers[candidates], sizes[i], sizes[candidates]
        )
        n_to_verify = np.count_nonzero(estimates >= similarity.min_estimate)
        candidates = candidates[np.argsort(-estimates)[:n_to_verify]]
        # Verify the best candidate first, since a match usually lets us skip the rest.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[roots[batch] != roots[i]]
            if len(batch) and len(matches := sets.similar(i, batch, threshold)):
                merged_roots = roots[np.append(matches, i)]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots


def _label_cells(
    local_roots: DataFrame, node_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each node a ``cell`` and a component ``label`` within that cell.

    The label is the id of a connected anchor if there is one, otherwise of a node in the same cell.
    """
    partitioned = _partition_by_weight(
        local_roots, F.col("home"), "cell", similarity.cell_shingles
    )
    anchors = (
        partitioned.filter("n_parts > 1")
        .groupBy("home", "n_parts", F.pmod(F.hash("node_id"), F.lit(_N_ANCHORS)))
        .agg(F.max_by("node_id", F.struct("n_mates", "node_id")).alias("node_id"))
        .withColumn("part", explode_buckets(F.col("n_parts")))
        .select(
            "node_id", "home", F.xxhash64("home", "part").alias("cell"), F.lit(True)
        )
    )
    cell_nodes = partitioned.select(
        "node_id", "home", "cell", F.lit(False).alias("anchored")
    )
    cells = skew_aware_join(
        cell_nodes.union(anchors), node_sets, "node_id", like=local_roots
    )

    def label_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchored", "descending"), ("node_id", "ascending")])
        root_labels = table.select(["label", "anchored"]).take(
            _label_components(table, similarity)
        )
        node_attrs = table.select(["node_id", "n_shingles", "home", "cell"])
        labelled = pa.table(
            node_attrs.columns + root_labels.columns,
            node_attrs.column_names + root_labels.column_names,
        )
        return labelled[np.count_nonzero(table["anchored"].to_numpy()) :]

    initial_columns = {"label": F.col("node_id"), "side": F.col("node_id")}
    cells = cells.withColumns(
        {**initial_columns, "n_shingles": F.expr("length(shingles) DIV 8")}
    )
    schema = "node_id long, n_shingles long, home long, cell long, label long, anchored boolean"
    by_cell = cells.repartition(
        get_task_count(local_roots.sparkSession), "cell"
    ).groupBy("cell")
    return by_cell.applyInArrow(label_cell, schema)


def _unresolved_bucket_members(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the labelled members of buckets that span multiple cells and multiple labels.

    Each row includes its bucket's total ``weight`` and highest-weight label, ``main_label``.
    """
    labelled_members = skew_aware_join(
        members.select("node_id", "bucket"), labelled, "node_id"
    )
    label_stats = labelled_members.groupBy("bucket", "label").agg(
        _total_weight().alias("weight"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        F.max_by("label", "weight").alias("main_label"),
        F.sum("weight").alias("weight"),
    )
    unresolved_buckets = materialize(bucket_stats.filter("is_open").drop("is_open"))
    return skew_aware_join(labelled_members, unresolved_buckets, "bucket", like=members)


def _assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Return ``node_id, label, side, tile``, co-locating bucket members with different labels.

    All buckets use the same blocks, so a pair is compared once however many buckets it shares.
    """
    nodes = materialize(members.drop("bucket", "main_label", "weight").distinct())
    nodes = _partition_by_weight(
        nodes, F.xxhash64("home", "anchored"), "block_id", capacity, _SMALL_BLOCK_COUNT
    )
    blocks = materialize(
        skew_aware_join(members, nodes.select("node_id", "block_id"), "node_id")
        .groupBy("bucket", "block_id")
        .agg(F.max(F.col("label") != F.col("main_label")).alias("has_outsider"))
    )
    minority_label_blocks = blocks.filter("has_outsider").select(
        "bucket", F.col("block_id").alias("other")
    )
    block_pair = F.sort_array(F.array_distinct(F.array("block_id", "other"))).alias(
        "ends"
    )
    tiles = (
        skew_aware_join(blocks, minority_label_blocks, "bucket")
        .select(block_pair)
        .distinct()
    )
    side = F.when(F.size("ends") == 1, F.col("cell")).otherwise(F.col("block_id"))
    assignments = nodes.join(
        tiles.withColumn("block_id", F.explode("ends")), "block_id"
    )
    return assignments.select("node_id", "label", side, F.xxhash64("ends"))


def _find_cross_cell_links(
    members: DataFrame, node_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs of labels connected by a match within an unresolved bucket."""
    is_small_bucket = F.col("weight") <= similarity.cell_shingles
    assignments = members.filter(is_small_bucket).select(
        "node_id", "label", "cell", "bucket"
    )
    if not (large_bucket_members := members.filter(~is_small_bucket)).isEmpty():
        assignments = assignments.union(
            _assign_tiles(large_bucket_members, similarity.cell_shingles)
        )
    assignments = materialize(assignments.toDF("node_id", "label", "side", "tile"))
    tile_rows = bloom_filtered_join(node_sets, F.col("node_id"), assignments, "inner")

    def find_tile_links(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        pairs = np.unique(
            np.column_stack([labels, labels[_label_components(table, similarity)]]),
            axis=0,
        )
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"label": pairs[:, 0], "other": pairs[:, 1]})

    by_tile = tile_rows.repartition(
        get_task_count(node_sets.sparkSession), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(find_tile_links, "label bigint, other bigint")


@frees_scratch
def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    for that document. Texts that are null or have no words are never linked. Rows with a null id
    are never linked either, and are kept with a null component. Rows that share an id each get an
    output row and share their links. Empty input gives empty output. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = materialize(_compute_signatures(docs, similarity))
    linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_aggs = F.min("doc_id").alias("node_id"), F.max("doc_id").alias("last_id")
    nodes = materialize(
        linkable.groupBy(*_DIGEST_COLUMNS, "n_shingles", "buckets").agg(*id_aggs)
    )
    duplicated_nodes = materialize(
        nodes.filter("node_id < last_id").select(*_DIGEST_COLUMNS, "node_id")
    )
    edges = skew_aware_join(linkable, duplicated_nodes, _DIGEST_COLUMNS).select(
        "doc_id", "node_id"
    )

    members = materialize(_members(nodes))
    local_roots = materialize(_assign_local_roots(members))
    node_sets = materialize(_load_shingle_sets(docs, local_roots, similarity))
    labelled = materialize(_label_cells(local_roots, node_sets, similarity))
    edges = edges.union(labelled.select("node_id", "label"))
    if not (
        unresolved := materialize(_unresolved_bucket_members(members, labelled))
    ).isEmpty():
        edges = edges.union(_find_cross_cell_links(unresolved, node_sets, similarity))

    components = connected_components(edges).toDF("doc_id", "component_id")
    return skew_aware_join(signatures, components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows have that id, the longest text is kept. Rows with a null id are always kept.
    """
    with scratch_scope(docs.sparkSession) as keep:
        grouped = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
        id_counts = grouped.groupBy("doc_id", "kept").count()
        duplicate_ids = keep(id_counts.filter("count > 1 OR NOT kept").drop("count"))
    unique_docs = bloom_filtered_join(docs, F.col("doc_id"), duplicate_ids, "left_anti")
    if (repeated_ids := duplicate_ids.filter("kept").drop("kept")).isEmpty():
        return unique_docs
    versions = bloom_filtered_join(docs, F.col("doc_id"), repeated_ids, "inner")
    sort_key = F.struct(F.length("text"), F.xxhash64(F.to_json(F.struct("*"))))
    versions = versions.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("preference")
    )
    deduplicated = versions.groupBy("doc_id").agg(
        F.max_by("row", "preference").alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
