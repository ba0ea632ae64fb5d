"""Read and write a tokenized corpus as flat files that a training loop can memory-map.

Each shard stores a range of documents in three headerless little-endian files:

- ``.tokens``: all token ids, as uint16 if the vocabulary fits and as uint32 otherwise;
- ``.offsets``: each document's start offset in those ids, plus the final end offset, as uint64;
- ``.docs``: the ``doc_id`` values as int64. Documents with a null id come last and have no entry.

The ``manifest`` Parquet table lists each shard with its ``base``, the number of tokens in all
earlier shards. Each task attempt writes uniquely named files, and the manifest, written last,
references only successful attempts. This makes executor loss and speculative execution safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.llm.arrays import sizes_to_offsets, to_binary_array
from couchvote.llm.texts import limit_batch_size, iter_slices, whole_text
from couchvote.llm.tokens import EOS_TOKEN_ID, BroadcastTokenizer
from couchvote.runtime import resolve_arrow_path, resolve_hadoop_path, get_task_count

_SHARD_SCHEMA = "shard int, name string, dtype string, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SUFFIXES = ("tokens", "offsets", "docs")
_IDS_PER_BATCH = 2**20


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark resolves, so that tasks use the same directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_token_files(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    path: str,
    end_id: int = EOS_TOKEN_ID,
) -> None:
    """Write each full text's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text is written as just ``end_id``. All rows are written, including duplicates.
    Ties on ``doc_id`` are broken by text hash, and null ids sort last. Empty input produces an
    empty manifest. Other columns are ignored. ``path`` must not already contain a corpus.
    """
    spark = docs.sparkSession
    output_dir = _qualify_path(spark, path)
    dtype = tokenizer.narrowest_dtype(end_id)
    file_system, manifest_path = resolve_hadoop_path(spark, f"{output_dir}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{path} already holds token files")
    file_system.mkdirs(manifest_path.getParent())

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        shard_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        arrow_fs, path_prefix = resolve_arrow_path(f"{output_dir}/{shard_name}")
        n_docs = n_tokens = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, docs_file = (
                stack.enter_context(
                    arrow_fs.open_output_stream(f"{path_prefix}.{suffix}")
                )
                for suffix in _SUFFIXES
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                for texts, doc_ids in iter_slices(batch["text"], batch["doc_id"]):
                    ids, bounds = tokenizer.encoder().encode_documents(texts, end_id)
                    tokens_file.write(ids.astype(dtype))
                    offsets_file.write((n_tokens + bounds[1:]).astype("<u8"))
                    docs_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
                    n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids)
        metadata = {
            "name": [shard_name],
            "dtype": [dtype],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
        yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **metadata})

    limit_batch_size(spark)
    # The last two keys mitigate skew: a hot doc_id or many identical rows can span several shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = (
        docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = (
        sorted_df.select("doc_id", "text")
        .mapInArrow(write_shard, _SHARD_SCHEMA)
        .toArrow()
    )
    shards = shards.sort_by("shard")
    base_offsets = sizes_to_offsets(shards["n_tokens"].to_numpy())[:-1]
    manifest_df = spark.createDataFrame(
        shards.append_column("base", pa.array(base_offsets))
    )
    manifest_df.coalesce(1).write.parquet(f"{output_dir}/manifest")


class TokenShard:
    """A random-access reader for one shard, given its path without suffix and its token dtype.

    Files on a mounted file system are memory-mapped. Other stores are accessed with range reads.
    """

    def __init__(self, path_prefix: str, dtype: str):
        arrow_fs, path_prefix = resolve_arrow_path(
            path_prefix
            if ":/" in path_prefix
            else f"file:{Path(path_prefix).absolute()}"
        )
        self._dtype = np.dtype(dtype)
        self._tokens, offsets_file, docs_file = (
            arrow_fs.open_input_file(f"{path_prefix}.{s}") for s in _SUFFIXES
        )
        with offsets_file, docs_file:
            self.offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            self.doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``start_doc`` to ``end_doc - 1``."""
        start_byte, end_byte = (
            int(self.offsets[doc]) * self._dtype.itemsize
            for doc in (start_doc, end_doc)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._dtype
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every stored document, in parallel by shard.

    ``start`` is the document's token offset in the corpus; ``ids`` are little-endian uint32 bytes.
    """
    input_dir = _qualify_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{input_dir}/{entry['name']}", entry["dtype"])
            null_doc_ids = pa.nulls(entry["n_docs"] - len(shard.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_doc_ids])
            split_points = (
                np.flatnonzero(np.diff(shard.offsets[:-1] // _IDS_PER_BATCH)) + 1
            )
            for start_doc, end_doc in pairwise([0, *split_points, entry["n_docs"]]):
                offsets = shard.offsets[start_doc : end_doc + 1]
                ids = to_binary_array(
                    shard.ids(start_doc, end_doc).astype("<u4"), offsets - offsets[0]
                )
                columns = [
                    doc_ids[start_doc:end_doc],
                    entry["base"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{input_dir}/manifest"
    )
    return manifest_df.repartitionByRange(get_task_count(spark), "shard").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )
