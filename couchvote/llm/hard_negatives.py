"""Hard negative mining by exact inner product search, pruned using segment statistics.

Each vector is split into equal-length segments, and the mean and standard deviation of each
segment are stored. The inner product of two segments of length ``l`` is ``l`` times the product of
their means, plus or minus at most ``l`` times the product of their standard deviations (Hwang, Han
and Ahn, 2012). Candidates are pruned with these bounds from coarse to fine segments, and only
those that pass every level are scored exactly.

Anchors are partitioned into blocks and all rows into shards, both of bounded size. Each
block-shard pair forms a *tile*, which returns only a few rows per anchor. The cross product is
never materialized, and neither frequent labels nor heavily duplicated vectors cause task skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from couchvote.functions.columns import explode_buckets, hash_bucket
from couchvote.functions.matrices import to_vector, unnest
from couchvote.llm.arrays import concat_ranges
from couchvote.llm.vectors import (
    is_finite_vector,
    pack_rows,
    quantize_vectors,
    unpack_rows,
)
from couchvote.operators.ranking import top_n
from couchvote.runtime import frees_scratch, materialize, get_task_count

# Rows per page, sized to stay in the CPU cache while all anchors in a tile scan them.
_PAGE_ROWS = 4096
# Number of anchors, mostly with the same label, whose bounds share the same matrix multiplications.
_ANCHOR_BATCH_SIZE = 16
_SCORE_BOUND = 2**62
_MATCHES_SCHEMA = "anchor_row bigint, band bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the hard negative range as percentages of a positive's score.

    Each component ``x`` is quantized to ``floor(scale * x)``. ``segments`` is the segment count at
    each pruning level, and ``tile_rows`` is the approximate maximum number of anchors and of rows
    per task; neither affects the results.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: float = 256
    segments: Sequence[int] = (2, 8, 32)
    tile_rows: int = 2**17

    def __post_init__(self):
        if (
            min(
                self.n_positives,
                self.n_negatives,
                self.tile_rows,
                *self.segments or [0],
            )
            < 1
        ):
            raise ValueError(
                f"the numbers of rows and of segments must be positive: {self}"
            )
        if any(fine % coarse for coarse, fine in pairwise(self.segments)):
            raise ValueError(
                f"each level must split the segments of the last: {self.segments}"
            )


def compute_segment_stats(points: np.ndarray, segments: Sequence[int]) -> np.ndarray:
    """Return each vector's segment means followed by their standard deviations, level by level."""
    levels = (points.reshape(len(points), n, -1) for n in segments)
    stats = [
        stat for level in levels for stat in (level.mean(axis=2), level.std(axis=2))
    ]
    return np.hstack(stats, dtype=np.float32)


class Page(NamedTuple):
    """A batch of rows as NumPy arrays; ``levels`` holds the segment statistics for each level."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, segments: Sequence[int]) -> "Page":
        """Build a page from a non-empty table of ``vec_id, label, point, summary``."""
        points = unpack_rows(rows["point"], np.int32).astype(np.int64)
        levels = np.hsplit(
            unpack_rows(rows["summary"], np.float32), 2 * np.cumsum(segments)[:-1]
        )
        ids_and_labels = to_vector(rows["vec_id"]), to_vector(rows["label"])
        return cls(
            *ids_and_labels,
            points,
            np.linalg.norm(points, axis=1),
            [level.copy() for level in levels],
        )

    def within_reach(
        self,
        anchors: "Page",
        is_candidate: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> list[np.ndarray]:
        """Return, per anchor, the indices of rows whose bounds overlap its score range at all levels.

        ``is_candidate`` is an anchor-by-row mask of the eligible pairs. Each level computes bounds
        only for rows that are still candidates for at least one anchor after the coarser levels.
        """
        row_indices, max_norm_products = (
            np.arange(len(self.ids)),
            anchors.norms * self.norms.max(),
        )
        for row_stats, anchor_stats in zip(self.levels, anchors.levels, strict=True):
            if not (is_active := is_candidate.any(axis=0)).all():
                row_indices, is_candidate = row_indices[
                    is_active
                ], is_candidate.compress(is_active, axis=1)
            n_segments = row_stats.shape[1] // 2
            active_stats = row_stats.take(row_indices, axis=0).T
            upper_weights = anchor_stats * (self.points.shape[1] // n_segments)
            lower_weights = upper_weights * np.repeat(np.float32([1, -1]), n_segments)
            # The tolerance exceeds the worst-case float32 rounding error of these sums.
            tolerance = (n_segments + 4) * 2.0**-22 * max_norm_products
            lower_limits, upper_limits = np.float32(
                [min_scores - tolerance, max_scores + tolerance]
            )[:, :, None]
            is_candidate = (
                is_candidate
                & (upper_weights @ active_stats >= lower_limits)
                & (lower_weights @ active_stats <= upper_limits)
            )
        return [row_indices.compress(mask) for mask in is_candidate]


def select_exact_dtype(max_norm_product: float) -> type:
    """Return the fastest dtype that keeps inner products exact, given the largest norm product."""
    return (
        np.float32
        if max_norm_product < 2**23
        else np.float64 if max_norm_product < 2**52 else np.int64
    )


class _TopNTracker:
    """Track the top ``n`` rows seen so far in each of an anchor's score bands."""

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, n: int):
        self._lows = min_scores
        self._highs = max_scores
        self._n = n
        self.low = min_scores.min()
        self.high = max_scores.max()
        self._ids = self._scores = np.zeros(0, np.int64)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each band's top rows in the descending scores."""
        starts = np.searchsorted(-self._scores, -self._highs)
        ends = np.searchsorted(-self._scores, -self._lows, side="right")
        return starts, np.minimum(ends - starts, self._n)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add scored rows and tighten ``low`` if possible. Ids must ascend, including across calls."""
        if not (in_range := (self.low <= scores) & (scores <= self.high)).any():
            return
        ids = np.append(self._ids, ids[in_range])
        scores = np.append(self._scores, scores[in_range])
        order = np.argsort(-scores, kind="stable")
        self._scores = scores[order]
        starts, sizes = self._places()
        thresholds = self._scores[starts + sizes - 1] + 1
        self.low = np.where(sizes == self._n, thresholds, self._lows).min()
        top_indices = order[np.unique(concat_ranges(starts, sizes))]
        self._ids, self._scores = ids[top_indices], scores[top_indices]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the band index, id and score of the top rows in every band."""
        starts, sizes = self._places()
        indices = concat_ranges(starts, sizes)
        return (
            np.repeat(np.arange(len(sizes)), sizes),
            self._ids[indices],
            self._scores[indices],
        )


def _search_page(
    page: Page, anchors: Page, trackers: Sequence[_TopNTracker], same_label: bool
) -> None:
    """Compute exact scores for the rows left after pruning and update each anchor's tracker."""
    is_eligible = (page.labels == anchors.labels[:, None]) == same_label
    is_eligible &= page.ids != anchors.ids[:, None]
    min_scores, max_scores = np.array(
        [(tracker.low, tracker.high) for tracker in trackers]
    ).T
    candidates = page.within_reach(anchors, is_eligible, min_scores, max_scores)
    points = anchors.points.astype(page.points.dtype)
    for tracker, point, row_indices in zip(trackers, points, candidates, strict=True):
        if len(row_indices):
            tracker.offer(
                page.ids[row_indices],
                (page.points.take(row_indices, axis=0) @ point).astype(np.int64),
            )


def _search_tile(
    block: pa.Table, shard: pa.Table, n: int, same_label: bool, segments: Sequence[int]
) -> pa.Table:
    """Return the shard's top ``n`` rows per anchor and score band, as ``_MATCHES_SCHEMA``."""
    matches = [np.zeros((4, 0), np.int64)]
    column_names = ["anchor_row", "band", "vec_id", "score"]
    if not (len(block) and len(shard)):
        return pa.table(list(matches[0]), column_names)
    block, shard = block.sort_by("label"), shard.sort_by("vec_id")
    batch_offsets = range(0, len(block), _ANCHOR_BATCH_SIZE)
    batches = [
        Page.of(block.slice(offset, _ANCHOR_BATCH_SIZE), segments)
        for offset in batch_offsets
    ]
    max_anchor_norm = max(anchors.norms.max() for anchors in batches)
    anchor_indices, bands = unnest(block["bands"])
    split_indices = np.flatnonzero(np.diff(anchor_indices)) + 1
    limits = (
        np.split(to_vector(bands.field(name)), split_indices)
        for name in ("low", "high")
    )
    trackers = [
        _TopNTracker(min_scores, max_scores, n)
        for min_scores, max_scores in zip(*limits, strict=True)
    ]
    for start in range(0, len(shard), _PAGE_ROWS):
        page = Page.of(shard.slice(start, _PAGE_ROWS), segments)
        points = page.points.astype(
            select_exact_dtype(max_anchor_norm * page.norms.max())
        )
        for anchors, batch_trackers in zip(
            batches, batched(trackers, _ANCHOR_BATCH_SIZE), strict=True
        ):
            _search_page(
                page._replace(points=points), anchors, batch_trackers, same_label
            )
    for row_id, tracker in zip(to_vector(block["row_id"]), trackers, strict=True):
        matches.append(np.broadcast_arrays(row_id, *tracker.result()))
    return pa.table(list(np.hstack(matches)), column_names)


def _materialize_vectors(
    rows: DataFrame, n_dims: int, mining: MiningConfig
) -> DataFrame:
    """Materialize rows with a quantized ``point``, its segment ``summary`` and a unique ``row_id``."""

    def encode_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = quantize_vectors(batch["embedding"], mining.scale, n_dims)
            quantized = batch.drop_columns("embedding").append_column(
                "point", pack_rows(points)
            )
            yield quantized.append_column(
                "summary", pack_rows(compute_segment_stats(points, mining.segments))
            )

    schema = (
        "vec_id bigint, label bigint, is_anchor boolean, point binary, summary binary"
    )
    encoded = rows.mapInArrow(encode_vectors, schema)
    return materialize(encoded.withColumn("row_id", F.monotonically_increasing_id()))


class _TiledSearch:
    """Tiled top-N search over the materialized ``rows``, using anchor rows as queries."""

    def __init__(self, rows: DataFrame, mining: MiningConfig):
        aggregates = F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))
        n_rows, n_anchors, max_dims = (
            value or 1 for value in rows.agg(*aggregates).first()
        )
        self.rows = _materialize_vectors(
            rows, ceil(max_dims / mining.segments[-1]) * mining.segments[-1], mining
        )
        self._segments = mining.segments
        self._n_blocks = ceil(n_anchors / mining.tile_rows)
        shards_for_parallelism = min(
            get_task_count(rows.sparkSession) / self._n_blocks, n_rows / _PAGE_ROWS
        )
        self._n_shards = ceil(max(n_rows / mining.tile_rows, shards_for_parallelism))

    def search(self, anchors: DataFrame, n: int, same_label: bool) -> DataFrame:
        """Return the top ``n`` rows per anchor and band, as ``_MATCHES_SCHEMA`` plus ``rank``.

        ``anchors`` must have a ``bands`` column of score ranges with ``low`` and ``high`` fields.
        """
        n_blocks = self._n_blocks
        n_shards = self._n_shards
        segments = self._segments
        n_tasks = min(n_blocks * n_shards, get_task_count(anchors.sparkSession))

        def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
            tiled = df.select("*", block.alias("block"), shard.alias("shard"))
            tile = F.col("block").cast("bigint") * n_shards + F.col("shard")
            tiled = tiled.withColumns(
                {"tile": tile, "task": (tile % n_tasks).cast("int")}
            )
            return tiled.repartitionById(n_tasks, "task").groupBy("task", "tile")

        def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, n, same_label, segments)

        blocks = group_by_tile(
            anchors, hash_bucket(n_blocks, "row_id"), explode_buckets(n_shards)
        )
        shards = group_by_tile(
            self.rows, explode_buckets(n_blocks), hash_bucket(n_shards, "row_id")
        )
        matches = blocks.cogroup(shards).applyInArrow(search_cogroup, _MATCHES_SCHEMA)
        return top_n(matches, ["anchor_row", "band"], [F.desc("score"), "vec_id"], n)


@frees_scratch
def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` must have ``vec_id``, ``embedding`` and a ``label`` of any type. Rows are scored by
    inner product with the anchor and ordered by descending score, with ties broken by smaller id.
    An anchor's positives are the top rows with the same label. Each positive's negatives are the
    top rows with a different label and a score within the configured percentages of the positive's
    score, ranked from 1. A positive that scores below zero therefore has no negatives and produces
    no output, as does an anchor with no positives.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded.
    Shorter vectors, including empty ones, are zero-padded. Duplicate rows count separately, but a
    row never matches an anchor with the same id. Empty input gives empty output. Extra columns are
    ignored.
    """
    valid_rows = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("bigint"),
        F.xxhash64("label").alias("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        F.col("embedding").cast("array<double>"),
    )
    searcher = _TiledSearch(valid_rows.filter(is_finite_vector("embedding")), mining)
    anchors = searcher.rows.filter("is_anchor")

    unbounded_band = F.array(
        F.struct(F.lit(-_SCORE_BOUND).alias("low"), F.lit(_SCORE_BOUND).alias("high"))
    )
    positives = searcher.search(
        anchors.withColumn("bands", unbounded_band), mining.n_positives, True
    )
    one_percent = F.col("score").cast("decimal(19)") / 100
    positives = positives.select(
        F.col("anchor_row").alias("row_id"),
        F.struct(
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.ceil(one_percent * mining.min_percent).cast("bigint").alias("low"),
            F.floor(one_percent * mining.max_percent).cast("bigint").alias("high"),
        ).alias("band"),
    )
    bands_by_anchor = positives.filter("band.low <= band.high").groupBy("row_id")
    anchors = materialize(
        anchors.join(
            bands_by_anchor.agg(F.collect_list("band").alias("bands")), "row_id"
        )
    )

    positive_pairs = anchors.select("row_id", "vec_id", F.posexplode("bands"))
    positive_pairs = positive_pairs.toDF("anchor_row", "anchor_id", "band", "positive")
    negatives = searcher.search(anchors, mining.n_negatives, False)
    return negatives.join(positive_pairs, ["anchor_row", "band"]).selectExpr(
        "anchor_id",
        "positive.positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive.positive_score",
        "score AS negative_score",
    )
