"""Helpers to apply vectorized functions to a text column and split texts into hashed words.

Tasks process slices of whole texts, so memory scales with the longest text, not the partition.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couchvote.llm.arrays import from_binary_array, hash_spans

# Slices are sized to fit the CPU cache. The per-row overhead covers operators' per-text state.
_SLICE_BYTES, _ROW_BYTES = 2**19, 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit content hash that identifies a text regardless of its row id."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even inside an array lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Add the given fields of ``struct`` as columns, replacing any with the same name."""
    temp_col = "_" * (1 + max(map(len, [*df.columns, *field_names])))
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield aligned slices of the columns, each with about half a megabyte of the first column."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(columns[0]).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(cumulative_bytes)]):
        yield [column[start:end] for column in columns]


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence[np.ndarray | pa.Array]],
    schema_ddl: str,
    input_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to slices of ``input_cols``.

    The input defaults to ``whole_text()``. No other columns are sent to the Python worker.
    """
    limit_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(compute_fn(*chunk), field_names)
            for chunk in iter_slices(*columns)
        ]
        return pa.concat_arrays(results)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in a later filter.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    return with_fields(df, compute_udf(*(input_cols or [whole_text()])), field_names)


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each newline-terminated, and their offsets."""
    newline = pa.scalar("\n", texts.type)
    empty = pa.scalar("", texts.type)
    return from_binary_array(pc.binary_join_element_wise(texts, newline, empty))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with the class that ``classify_char`` assigns to its character."""
    ascii_classes = bytes(classify_char(chr(code)) for code in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    distinct = np.unique(code_points)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[distinct] = [classify_char(chr(code)) for code in distinct.tolist()]
    classes[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


class Words(NamedTuple):
    """The words in a batch of texts, as byte spans of ``data`` and a ragged array of hashes."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _words_from_mask(
    data: np.ndarray, byte_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(
        data, byte_bounds, starts, ends, hash_spans(data, starts, ends), bounds
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, without normalization."""
    data, byte_bounds = to_terminated_bytes(texts)
    return _words_from_mask(
        data, byte_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters, marks and digits, dropping punctuation."""
    data, byte_bounds = to_terminated_bytes(pc.utf8_lower(texts))
    word_mask = classify_bytes(
        data, lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return _words_from_mask(data, byte_bounds, word_mask.view(bool))
