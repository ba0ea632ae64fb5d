"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. Its smallest chunk is then replaced by the
best-fitting pair of unpacked chunks, if that leaves less unused space. Chunks of equal length are
interchangeable, so the algorithm only needs a histogram of lengths, whose size depends on the
sequence capacity and not on the corpus. This allows the whole corpus to be packed globally: Spark
builds the histogram, ranks the chunks within each length, and joins every chunk to its slot.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couchvote.llm.tokens import EOS_TOKEN_ID, BroadcastTokenizer, with_token_ids
from couchvote.operators.skew import find_hot_keys
from couchvote.runtime import create_literal_df, materialize

MAX_SEQUENCE_LENGTH = 1024

_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    dtype: str = "<u4",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the tokens into chunks.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split: the first chunk holds the remainder and the rest are full. ``start`` is the chunk's token
    offset in the document, and ``ids`` holds the token ids as ``dtype`` bytes. A null or empty
    text gives one chunk containing only the EOS token. Rows with a null or duplicate id are
    processed like any other. Other columns are dropped.
    """
    token_bytes = np.dtype(dtype).itemsize
    n_tokens = (F.length("ids") / token_bytes).cast("bigint")
    chunk_ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    chunk_tokens = F.substring(
        "ids", (start * token_bytes + 1).cast("int"), (length * token_bytes).cast("int")
    )
    tokenized = with_token_ids(
        docs.select("doc_id", "text"), tokenizer, eos_token_id, dtype
    )
    return tokenized.select(
        "doc_id", "ids", F.posexplode(chunk_ends).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        chunk_tokens.alias("ids"),
    )


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Find the two remaining lengths with the largest sum that fits in ``free_space``.

    Ties go to the most balanced pair. Returns an empty tuple if no pair fits.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    totals = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return ()
    best_index = np.flatnonzero(totals == totals.max())[-1]
    return int(longer[best_index]), int(shorter[best_index])


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of sequences using it.

    ``histogram[n]`` is the number of chunks of length ``n``, and its last index is the capacity.
    A pattern repeats until too few chunks of one of its lengths remain. This at least halves that
    length's count, so the number of patterns is bounded by the capacity and not by the counts.
    """
    remaining = histogram.copy()
    while remaining.any():
        pattern, free_space = Counter(), len(remaining) - 1
        while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
            length = int(fitting_lengths[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= length * pattern[length]
        smallest = min(pattern)
        if (
            free_space
            and pattern.total() > 1
            and sum(pair := _find_best_pair(remaining, free_space + smallest))
            > smallest
        ):
            pattern = pattern - Counter([smallest]) + Counter(pair)
            remaining[smallest] += 1
            np.subtract.at(remaining, list(pair), 1)
        n_repeats = min(int(remaining[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_repeats
        yield pattern, 1 + n_repeats


def _allocate_slots(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOTS_SCHEMA`` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in best_two_fit(histogram):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += n * n_sequences
            yield length, first_rank, next_rank[length], n, first_sequence, offset
            offset += n * length
        first_sequence += n_sequences


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the ``n`` chunks of each length from 0, using about sqrt(n) separately sorted shards."""
    shard_keys = [F.col("doc_id"), F.col("piece")]
    if hot_keys := find_hot_keys(chunks, ["doc_id", "piece"]):
        shard_keys.append(F.when(hot_keys.is_hot, F.col("origin")))
    n_shards = F.lit(np.ceil(np.sqrt(histogram)).astype(np.int32))[
        F.col("length").cast("int")
    ]
    sharded = chunks.withColumn("shard", F.pmod(F.xxhash64(*shard_keys), n_shards))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - F.col("count")).alias("base")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "doc_id", "piece", "origin"
    )
    numbered = sharded.withColumn("number", F.row_number().over(shard_window))
    return numbered.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.expr("base + number - 1")
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with ``doc_id, piece, length``.

    Every row is assigned exactly once, including duplicates. Chunks within a sequence are
    contiguous and ordered longest first. Chunks of equal length are assigned by ``doc_id`` and
    ``piece``, with input order only breaking ties. Empty input gives empty output. Raises
    ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    rows = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        "doc_id",
        "piece",
        F.col("length").cast("bigint"),
        F.monotonically_increasing_id().alias("origin"),
    )
    materialized = materialize(rows)
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {capacity} tokens")
    slots = F.broadcast(
        create_literal_df(spark, _allocate_slots(histogram), _SLOTS_SCHEMA)
    )
    with_slots = _rank_within_length(materialized, histogram).join(slots, "length")
    return with_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", "parts.doc_id", "parts.length", token_ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )
