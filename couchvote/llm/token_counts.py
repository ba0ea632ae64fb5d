"""Exact token counting with a two-tier cache inside each map task.

The first tier is a compact broadcast hash table of token counts for frequent pre-tokens. Misses
fall back to the second tier, the worker-local cache, and only pre-tokens missing from both are
encoded. Counting needs no shuffle. To find the frequent pre-tokens beforehand, each task emits
one bounded-size summary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from couchvote.llm.arrays import from_binary_array, segment_sums, to_binary_array
from couchvote.llm.texts import (
    with_computed_columns,
    limit_batch_size,
    iter_slices,
    whole_text,
)
from couchvote.llm.tokens import HashTable, Pieces, BroadcastTokenizer

# Longer pre-tokens are left to the worker-local cache, which bounds a summary's size in bytes.
_MAX_PRE_TOKEN_BYTES = 32
# A task compacts its buffered counts once they exceed this multiple of the summary size.
_SUMMARY_SIZE_FACTOR = 8
_MERGE_LEVELS = 3
_SUMMARY_SCHEMA = pa.schema({"piece": pa.binary(), "n": pa.int64()})


def _merge_heavy_hitters(n_entries: int, *counts: pa.Table) -> pa.Table:
    """Merge counts into a summary of the most frequent pieces (Misra and Gries, 1982)."""
    totals = (
        pa.concat_tables(counts)
        .group_by("piece", use_threads=False)
        .aggregate([("n", "sum")])
    )
    frequencies = totals["n_sum"].to_numpy()
    top_indices, evicted_indices = np.split(
        np.argsort(-frequencies, kind="stable"), [n_entries]
    )
    adjusted_counts = frequencies[top_indices] - frequencies[evicted_indices].max(
        initial=0
    )
    return pa.table(
        [totals["piece"].take(top_indices), adjusted_counts], schema=_SUMMARY_SCHEMA
    )


def build_token_count_cache(
    docs: DataFrame, tokenizer: BroadcastTokenizer, n_entries: int = 2**16
) -> HashTable:
    """Build a table of token counts for ``n_entries`` frequent pre-tokens, at 18 bytes per entry.

    Scans every text. Each task emits one bounded-size summary, and a tree aggregation merges
    them. Any short pre-token with a relative frequency above ``1 / n_entries`` is guaranteed to
    be included. The contents affect only the cache hit rate, never the counts, so a table can be
    reused for similar corpora.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = [_SUMMARY_SCHEMA.empty_table()]
        for (texts,) in (chunk for batch in batches for chunk in iter_slices(batch[0])):
            pieces, _ = tokenizer.encoder().cut(texts)
            piece_bytes = to_binary_array(pieces.data, np.append(0, pieces.ends))
            counts = pa.table(
                piece_bytes.value_counts().flatten(), schema=_SUMMARY_SCHEMA
            )
            buffered.append(
                counts.filter(
                    pc.binary_length(counts[0]).to_numpy() <= _MAX_PRE_TOKEN_BYTES
                )
            )
            if sum(map(len, buffered)) > _SUMMARY_SIZE_FACTOR * n_entries:
                buffered = [_merge_heavy_hitters(n_entries, *buffered)]
        for summary in (
            _merge_heavy_hitters(n_entries, *buffered).combine_chunks().to_batches()
        ):
            yield pa.record_batch({"summary": [summary.serialize().to_pybytes()]})

    limit_batch_size(docs.sparkSession)
    serialized_df = docs.select(whole_text()).mapInArrow(
        summarize_partition, "summary binary"
    )
    summaries = serialized_df.rdd.map(
        lambda row: pa.table(pa.ipc.read_record_batch(row[0], _SUMMARY_SCHEMA))
    )
    merge = partial(_merge_heavy_hitters, n_entries)
    merged = summaries.treeAggregate(
        _SUMMARY_SCHEMA.empty_table(), merge, merge, _MERGE_LEVELS
    )
    frequent_pieces = Pieces.between(*from_binary_array(merged["piece"]))
    lengths = tokenizer.encoder().lengths(frequent_pieces)
    is_cacheable = (lengths > 0) & (lengths < 256)
    cache = HashTable.with_room(n_entries, np.uint8)
    cache.add(frequent_pieces.hashes[is_cacheable], lengths[is_cacheable])
    return cache


def count_tokens(
    docs: DataFrame, tokenizer: BroadcastTokenizer, count_cache: HashTable | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each row's full text.

    BOS, EOS and padding tokens are not counted, and nothing is truncated. A null or empty text
    has 0 tokens. Duplicate rows are preserved, empty input gives empty output, and other columns
    do not affect the count; an existing ``n_tokens`` column is replaced. ``count_cache`` is the
    first-tier cache. By default it is built from ``docs``, which costs one extra scan.
    """
    cache = (
        build_token_count_cache(docs, tokenizer) if count_cache is None else count_cache
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(tuple(cache))

    def count_slice(texts: pa.Array) -> list[np.ndarray]:
        encoder = tokenizer.encoder()
        pieces, bounds = encoder.cut(texts)
        lengths = HashTable(*broadcast_cache.value).get(pieces.hashes).astype(np.int64)
        cache_misses = np.flatnonzero(lengths == 0)
        lengths[cache_misses] = encoder.lengths(pieces.take(cache_misses))
        return [segment_sums(lengths, bounds)]

    return with_computed_columns(docs, count_slice, "n_tokens bigint")
