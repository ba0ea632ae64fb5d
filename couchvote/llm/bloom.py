"""A blocked Bloom filter in task code, and a join that shuffles only the rows which pass one."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.operators.bloom import (
    BIT_STRIDE,
    BLOCK_SHIFT,
    MAX_FILTER_BYTES,
    WORDS_PER_BLOCK,
    build_filter,
    probe_filter,
)
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import is_broadcastable


def probe_hashes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of the ``hashes`` that the filter may hold; ``probe`` for task code."""
    hashes = hashes.view(np.int64)
    firsts = (
        (hashes >> BLOCK_SHIFT) & (len(words) // WORDS_PER_BLOCK - 1)
    ) * WORDS_PER_BLOCK
    left = np.flatnonzero((words[firsts] >> (hashes & 63)) & 1 == 1)
    for word in range(1, WORDS_PER_BLOCK):
        places = (hashes[left] >> BIT_STRIDE * word) & 63
        left = left[(words[firsts[left] + word] >> places) & 1 == 1]
    return left


def bloom_filtered_join(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    how: str,
    words: np.ndarray | None = None,
) -> DataFrame:
    """Join many ``rows`` by ``key`` to a stored ``table`` that few of them match.

    The table's first column is its key, and its others replace their namesakes in ``rows``.
    ``how`` is ``inner``, ``left`` or ``left_anti``. Rows that a filter of the table's keys rules
    out stay where they are; the rest go through an exact join, salted if a key is hot. ``words``
    is such a filter, of the ``xxhash64`` of the keys. Without one it is built here, unless the
    table is small enough to broadcast or too large for a filter to rule much out.
    """
    table = table.withColumnRenamed(table.columns[0], "_key")
    added = [] if how == "left_anti" else table.columns[1:]
    table = table.withColumn("_hash", F.xxhash64("_key"))
    if (
        words is None
        and not is_broadcastable(table)
        and table.count() <= MAX_FILTER_BYTES
    ):
        words = build_filter(table, F.col("_hash"))
    # As the output of a generator, the key is computed once and not again for every probe.
    keyed = rows.select(
        F.struct("*").alias("_row"), F.explode(F.array(key)).alias("_key")
    )
    keyed = keyed.withColumn(
        "_hash", F.xxhash64(F.col("_key").cast(table.schema[0].dataType))
    )
    if words is None:
        joined = skew_aware_join(keyed, table, ["_hash", "_key"], how)
    else:
        probed = probe_filter(keyed, words, F.col("_hash"), "_passes")
        joined = skew_aware_join(
            probed.filter("_passes"), table, ["_hash", "_key"], how
        )
        if how != "inner":
            joined = joined.unionByName(
                probed.filter("NOT _passes"), allowMissingColumns=True
            )
    replaced = {name.lower() for name in added}
    clashing = [f"`{name}`" for name in rows.columns if name.lower() in replaced]
    carried = F.col("_row").dropFields(*clashing) if clashing else F.col("_row")
    return joined.withColumn("_row", carried).select("_row.*", *added)
