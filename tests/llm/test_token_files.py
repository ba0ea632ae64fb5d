import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from couchvote.llm import jobs
from couchvote.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.helpers import assert_same_rows, read_table, session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

MULTI_SHARD_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shards_contain_all_token_ids_in_order(spark, small_dir, tmp_path, library_ids):
    with session_settings(spark, MULTI_SHARD_CONF):
        result = jobs.export_token_files(spark, small_dir, str(tmp_path))
    all_ids, expected = [], []
    for doc_id, text, *_ in sorted(read_table(small_dir, "documents")):
        ids = [*library_ids(text), 2]
        expected.append(
            (doc_id, len(all_ids), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        all_ids += ids
    # Simulate an orphaned file from a failed task attempt.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half a shard")
    assert_same_rows(result, expected)

    shards = pq.read_table(tmp_path / "manifest").to_pylist()
    memmaps = [
        np.memmap(tmp_path / f"{shard['name']}.tokens", "<u2", "r") for shard in shards
    ]
    assert len(shards) == 4 and np.concatenate(memmaps).tolist() == all_ids
    last_shard = TokenShard(str(tmp_path / shards[-1]["name"]), shards[-1]["dtype"])
    _, start, n_tokens, _ = expected[last_shard.doc_ids[3]]
    assert last_shard.ids(3, 4).tolist() == all_ids[start : start + n_tokens]


def test_handles_edge_case_rows_conflicting_columns_and_uint32_token_ids(
    spark, tmp_path, tokenizer, library_ids
):
    rows = [*EDGE_CASE_ROWS, *[(7, "kaki")] * 50]
    path = str(tmp_path / "with space")
    docs = with_conflicting_columns(documents(spark, rows), "origin", "text_hash")
    with session_settings(spark, MULTI_SHARD_CONF):
        write_token_files(docs, tokenizer, path, end_id=70_000)
    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert_same_rows(
        actual, [(doc_id, [*library_ids(text), 70_000]) for doc_id, text in rows]
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "kaki")]), tokenizer, str(tmp_path))
