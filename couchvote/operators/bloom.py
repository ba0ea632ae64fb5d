"""A blocked Bloom filter for pruning rows before a shuffle.

A key's hash selects one block of eight 64-bit words (a cache line) and sets one bit in each word
(Putze, Sanders and Singler, 2007). The filter has no false negatives.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.functions.matrices import to_list_array

MAX_FILTER_BYTES = 32 * 2**20

WORDS_PER_BLOCK = 8
# The low 41 bits of a hash select the bits within a block; the remaining bits select the block.
BIT_STRIDE, BLOCK_SHIFT = 5, 41


def _block(key_hash: Column, n_blocks: int) -> Column:
    return (
        F.shiftrightunsigned(key_hash, BLOCK_SHIFT).bitwiseAND(n_blocks - 1).cast("int")
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = (
        F.shiftrightunsigned(key_hash, BIT_STRIDE * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def build_filter(
    keys: DataFrame,
    key_hash: Column,
    bytes_per_key: int = 2,
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build a Bloom filter from the 64-bit ``key_hash`` of each row in ``keys``; return its words.

    Bits are aggregated on the executors, so only blocks are collected. The size is capped at
    ``max_bytes``: beyond that, additional keys only raise the false positive rate.
    """
    block_bytes = 8 * WORDS_PER_BLOCK
    max_blocks = min(2 * bytes_per_key * keys.count(), max_bytes) // block_bytes
    n_blocks = 1 << max(max_blocks.bit_length() - 1, 0)
    word_aggs = (
        F.bit_or(_bit_mask(key_hash, i)).alias(f"word_{i}")
        for i in range(WORDS_PER_BLOCK)
    )
    blocks = keys.groupBy(_block(key_hash, n_blocks).alias("block")).agg(*word_aggs)
    block_ids, *word_columns = (
        column.to_numpy() for column in blocks.toArrow().columns
    )
    words = np.zeros((n_blocks, WORDS_PER_BLOCK), np.int64)
    words[block_ids] = np.column_stack(word_columns)
    return words.ravel()


def probe_filter(
    df: DataFrame, words: np.ndarray, key_hash: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether the filter might contain ``key_hash``. Uses Spark codegen."""
    filter_table = pa.table({"words": to_list_array(words[None])})
    filter_words = df.sparkSession.createDataFrame(filter_table).scalar()
    offset = _block(key_hash, len(words) // WORDS_PER_BLOCK) * WORDS_PER_BLOCK
    # Tasks receive one copy of the filter per reference to it. A generator keeps that to one.
    block = F.explode(F.array(F.slice(filter_words, offset + 1, WORDS_PER_BLOCK)))
    bit_checks = (
        F.get(output_col, i).bitwiseAND(_bit_mask(key_hash, i)) != 0
        for i in range(WORDS_PER_BLOCK)
    )
    return df.withColumn(output_col, block).withColumn(
        output_col, reduce(and_, bit_checks)
    )
