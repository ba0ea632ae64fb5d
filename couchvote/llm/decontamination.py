"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A *seed* is the hash of a word window with some positions masked out. To tolerate ``k``
substitutions, positions are assigned round-robin to ``k + 2`` groups, and each pair of groups
defines a mask that ignores all other groups. Any ``k`` substitutions leave at least two groups
unchanged, so seeding has no false negatives. Training seeds are prefiltered with a Bloom filter of
the benchmark seeds and then joined with them.

Items generated from the same template can share seeds by the thousand, so candidates are not
verified pairwise. Instead, each distinct candidate window is rehashed once for every combination
of ``k`` masked positions. Two windows are within the tolerance if and only if they share one of
these *variants*.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.functions.matrices import to_matrix, to_vector
from couchvote.llm.arrays import hash_integers, to_list_array, window_sums
from couchvote.llm.bloom import build_filter, probe_hashes, bloom_filtered_join
from couchvote.llm.texts import (
    Words,
    let,
    limit_batch_size,
    split_normalized_words,
    iter_slices,
    text_key,
    whole_text,
)
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize, scratch_scope

_WINDOW_SCHEMA = "start bigint, words array<bigint>, seeds array<bigint>"
# The filter is probed several times per corpus word, so the false positive rate must be very low.
_FILTER_BYTES_PER_SEED = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching training text against benchmark items.

    A leak is a match of ``words`` consecutive words of an item with at most ``substitutions``
    words replaced. Shorter items must match in full, with proportionally fewer substitutions.
    Items shorter than ``min_item_words`` are *phrases*, which can appear in any text by chance.
    Phrases are matched exactly and reported, but do not count as leaks.
    """

    words: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self):
        if not 0 <= 2 * self.substitutions < self.words:
            raise ValueError(f"most words of a window must match, unlike in {self}")
        if not 1 < self.min_item_words <= self.words:
            raise ValueError(
                f"min_item_words must be from 2 to words, unlike in {self}"
            )

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of ``width`` words."""
        return (
            width * self.substitutions // self.words
            if width >= self.min_item_words
            else 0
        )


class Leaks(NamedTuple):
    """Annotated documents and the ``item_set, item_id`` mapping for the sets they reference."""

    documents: DataFrame
    members: DataFrame


def _compute_seeds(
    hashes: np.ndarray, width: int, config: OverlapConfig
) -> Iterator[np.ndarray]:
    """Yield one array per mask, containing the seed of the window at each start position."""
    n_groups = config.tolerance(width) + 2
    group_sums = [
        window_sums(hashes, width, range(g, width, n_groups)) for g in range(n_groups)
    ]
    for left, right in combinations(group_sums, 2):
        yield hash_integers(left + right, width).view(np.int64)


def _build_window_batch(
    words: Words, keys: pa.Array, width: int, starts: np.ndarray, seeds: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of ``key`` and ``_WINDOW_SCHEMA``, dropping windows that span multiple texts."""
    order = np.argsort(starts, kind="stable")
    starts, seed_offsets = np.unique(starts[order], return_index=True)
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    word_hashes = words.hashes.view(np.int64)[starts[:, None] + np.arange(width)]
    columns = {
        "key": keys.take(text_indices),
        "start": starts - words.bounds[text_indices],
        "words": to_list_array(word_hashes.ravel(), np.arange(len(starts) + 1) * width),
        "seeds": to_list_array(seeds[order], np.append(seed_offsets, len(seeds))),
    }
    return pa.record_batch(columns).filter(
        starts + width <= words.bounds[text_indices + 1]
    )


def _benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return ``item_id`` and the ``_WINDOW_SCHEMA`` columns for every window of every item."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, item_ids in (
            chunk for batch in batches for chunk in iter_slices(*batch.columns)
        ):
            words = split_normalized_words(texts)
            n_words = np.diff(words.bounds)
            widths = np.repeat(np.minimum(n_words, config.words), n_words)
            for width in np.unique(widths).tolist():
                seeds = np.array(list(_compute_seeds(words.hashes, width, config)))
                starts = np.flatnonzero(widths[: seeds.shape[1]] == width)
                seed_starts = np.tile(starts, len(seeds))
                yield _build_window_batch(
                    words, item_ids, width, seed_starts, seeds[:, starts].ravel()
                )

    items = benchmark.select(whole_text(), F.col("item_id").cast("bigint"))
    windows = items.mapInArrow(extract_windows, f"key bigint, {_WINDOW_SCHEMA}")
    return windows.withColumnRenamed("key", "item_id")


def _candidate_windows(
    docs: DataFrame,
    seed_filter: np.ndarray,
    widths: Sequence[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return the windows of ``docs`` with seeds that pass the Bloom filter, and those seeds."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def filter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, keys in (
            chunk for batch in batches for chunk in iter_slices(*batch.columns)
        ):
            words = split_normalized_words(texts)
            for width in widths:
                starts, hits = [], []
                for seeds in _compute_seeds(words.hashes, width, config):
                    starts.append(probe_hashes(broadcast_filter.value, seeds))
                    hits.append(seeds[starts[-1]])
                yield _build_window_batch(
                    words, keys, width, np.concatenate(starts), np.concatenate(hits)
                )

    return docs.select(whole_text(), text_key()).mapInArrow(
        filter_windows, f"key binary, {_WINDOW_SCHEMA}"
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans of ``start`` and exclusive ``end``."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda p, i: ~(p + step).eqNullSafe(F.get(positions, i + step))
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _masked_variants(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return ``window, variant`` for each distinct window and combination of masked positions."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = to_vector(batch["words"].value_lengths())
            for width in np.unique(widths).tolist():
                rows = batch.filter(widths == width)
                terms = hash_integers(to_matrix(rows["words"], width), np.arange(width))
                totals = terms.sum(axis=1)
                for masked in map(
                    list, combinations(range(width), config.tolerance(width))
                ):
                    variants = hash_integers(
                        totals - terms[:, masked].sum(axis=1), width
                    ).view(np.int64)
                    yield pa.record_batch(
                        {"window": rows["window"], "variant": variants}
                    )

    return (
        windows["window", "words"]
        .distinct()
        .mapInArrow(generate_variants, "window bigint, variant bigint")
    )


def _find_seed_matches(
    docs: DataFrame, item_windows: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate windows of ``docs`` and the benchmark windows sharing a seed with them."""
    limit_batch_size(docs.sparkSession)
    hashed_windows = materialize(item_windows.withColumn("window", F.xxhash64("words")))
    widths = [
        row[0] for row in hashed_windows.select(F.size("words")).distinct().collect()
    ]
    item_seeds = hashed_windows.withColumn("seed", F.explode("seeds"))
    seed_filter = build_filter(item_seeds, F.col("seed"), _FILTER_BYTES_PER_SEED)
    candidates = _candidate_windows(docs, seed_filter, widths, config).distinct()
    candidates = materialize(candidates.withColumn("window", F.xxhash64("words")))
    candidate_seeds = candidates.select(F.explode("seeds").alias("seed")).distinct()
    return candidates, skew_aware_join(
        item_seeds, materialize(candidate_seeds), "seed", "left_semi"
    )


def _verify_candidates(
    candidates: DataFrame, item_variants: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join each candidate ``window`` to ``item_variants``, which has one row per ``variant``."""
    return skew_aware_join(
        _masked_variants(candidates, config), materialize(item_variants), "variant"
    )


def _aggregate_leaks_by_text(verified: DataFrame, config: OverlapConfig) -> DataFrame:
    """Aggregate by ``key`` into leaked ``spans`` and the item sets matched as leaks or phrases."""
    is_leak = F.size("words") >= config.min_item_words
    window = F.struct("start", (F.col("start") + F.size("words") - 1).alias("last"))
    windows = F.collect_set(F.when(is_leak, window))
    leaked_positions = F.flatten(
        F.transform(windows, lambda w: F.sequence(w.start, w.last))
    )
    item_set_info = F.struct("n_items", "first_item", "item_set")
    return verified.groupBy("key").agg(
        let(
            F.sort_array(F.array_distinct(leaked_positions)), _positions_to_spans
        ).alias("spans"),
        F.sort_array(F.collect_set(F.when(is_leak, item_set_info))).alias("leaks"),
        F.sort_array(F.collect_set(F.when(~is_leak, item_set_info))).alias("phrases"),
    )


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> Leaks:
    """Add ``spans``, ``leaks``, ``phrases`` and ``contaminated`` to each row, using its full text.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case and punctuation.
    ``spans`` contains the leaked ranges as zero-based word positions. ``leaks`` lists the sets of
    items that share a matched passage, smallest set first, as ``n_items, first_item, item_set``.
    This distinguishes boilerplate common to many items from a leak of a single item. ``members``
    maps each set to all of its items. ``phrases`` has the same structure for short items, which
    never mark a row as contaminated.

    Items with a null id are treated as a single item. Null and empty texts never match, on either
    side. An empty benchmark contaminates nothing, and empty input gives empty output. Duplicate
    rows are preserved, document ids are ignored, and existing columns with the same names as the
    added columns are overwritten.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        candidates, seed_matches = _find_seed_matches(
            docs, _benchmark_windows(benchmark, config), config
        )
        item_windows = materialize(
            seed_matches.select("window", "words", "item_id").distinct()
        )
        item_variants = skew_aware_join(
            item_windows.drop("words"),
            materialize(_masked_variants(item_windows, config)),
            "window",
        )
        item_variants = materialize(
            item_variants.select("variant", "item_id").distinct()
        )
        item_sets = item_variants.groupBy("variant").agg(
            F.bit_xor(F.xxhash64("item_id")).alias("item_set"),
            F.count("*").alias("n_items"),
            F.min("item_id").alias("first_item"),
        )
        matches = materialize(_verify_candidates(candidates, item_sets, config))
        window_matches = materialize(matches.drop("variant").distinct())
        text_leaks = persist_result(
            _aggregate_leaks_by_text(
                skew_aware_join(candidates, window_matches, "window"), config
            )
        )
        representatives = matches.groupBy("item_set").agg(
            F.min("variant").alias("variant")
        )
        members = persist_result(
            item_variants.join(representatives, "variant").select("item_set", "item_id")
        )
    coalesced_columns = {
        name: F.coalesce(name, F.array()) for name in text_leaks.columns[1:]
    }
    annotated = bloom_filtered_join(docs, text_key(), text_leaks, "left").withColumns(
        coalesced_columns
    )
    return Leaks(annotated.withColumn("contaminated", F.size("leaks") > 0), members)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``mark_leaks`` would flag as contaminated, leaving the rest unchanged."""
    item_windows = _benchmark_windows(benchmark, config).filter(
        F.size("words") >= config.min_item_words
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        candidates, seed_matches = _find_seed_matches(docs, item_windows, config)
        item_variants = (
            _masked_variants(seed_matches, config).select("variant").distinct()
        )
        matches = _verify_candidates(candidates, item_variants, config).select("window")
        leaked_windows = skew_aware_join(
            candidates, materialize(matches.distinct()), "window", "left_semi"
        )
        contaminated_keys = persist_result(leaked_windows.select("key").distinct())
    return bloom_filtered_join(docs, text_key(), contaminated_keys, "left_anti")
