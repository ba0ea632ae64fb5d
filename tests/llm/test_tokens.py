import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from couchvote.llm import jobs, tokens
from couchvote.llm.token_counts import count_tokens, build_token_count_cache
from couchvote.llm.tokens import (
    Encoder,
    HashTable,
    BroadcastTokenizer,
    default_tokenizer_path,
)
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Contractions, whitespace variants, combining marks, non-Latin scripts, recent Unicode additions, special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aab  \n\t\r\x0b\x1c\x00\x85\xa0\u2028\u3000\u180e\u200b",
    *"'''1²Ⅷ.,-é\u0301ß中\U0001f600\U00031350",
    *("'s", "'ll", "'RE", " the", "<|endoftext|>", "<|endoftext"),
]


def generate_edge_case_texts(n: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12))) for _ in range(n)
    ]


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_pretokenization_preserves_token_ids(library_ids):
    encoder = Encoder(".json", Path(default_tokenizer_path()).read_bytes())
    codepoint_texts = [
        f"a{chr(code)}1{chr(code)}.{chr(code)}  x" for code in range(0xD800)
    ]
    for texts in (generate_edge_case_texts(30_000), codepoint_texts):
        assert encode(encoder, texts) == [library_ids(text) for text in texts]


def test_cache_resets_when_full(monkeypatch, library_ids):
    monkeypatch.setattr(tokens, "_CACHED_PIECES", 64)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 100)
    encoder = Encoder(".json", Path(default_tokenizer_path()).read_bytes())
    rng = random.Random(1)
    for n_words in (5, 20, 20, 20, 500, 3, 40, 40):
        text = generate_text(rng, n_words)
        assert encode(encoder, [text]) == [library_ids(text)]


def test_hash_table_handles_collisions():
    keys = (np.arange(1, 41, dtype=np.uint64) << 40) | 127
    table = HashTable.with_room(30, np.uint8)
    table.add(keys[:30], np.arange(1, 31))
    assert table.get(keys).tolist() == [*range(1, 31), *[0] * 10]


def test_job_counts_match_tokenizer_library(spark, medium_dir, library_ids):
    library_counts = [
        (*doc[:2], len(library_ids(doc[1])))
        for doc in read_table(medium_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in library_counts
    ]
    assert_same_rows(jobs.count_document_tokens(spark, medium_dir), expected)


def test_count_cache_serves_most_lookups_and_counting_avoids_shuffle(
    spark, small_dir, tokenizer, capsys
):
    docs = jobs.read_table(spark, small_dir, "documents")
    cache = build_token_count_cache(docs, tokenizer, n_entries=4096)
    pieces, _ = tokenizer.encoder().cut(docs.toArrow()["text"].combine_chunks())
    assert np.count_nonzero(cache.keys) == 4096
    assert 0.6 < np.mean(cache.get(pieces.hashes) > 0) < 1
    count_tokens(docs, tokenizer, cache).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_count_cache_includes_frequent_pieces_from_any_partition(spark, tokenizer):
    rng = random.Random(2)
    texts = [f"{generate_text(rng, 3)} everywhere" for _ in range(5000)] + [
        " once" * 4000
    ]
    docs = documents(spark, enumerate(texts)).repartition(12)
    pieces, _ = tokenizer.encoder().cut(pa.array([" everywhere once"]))
    assert build_token_count_cache(docs, tokenizer, n_entries=8).get(
        pieces.hashes
    ).tolist() == [1, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_library_for_other_tokenizer_types(spark, name):
    path = str(Path(default_tokenizer_path()).with_name(name))
    texts = generate_edge_case_texts(300)
    if name.endswith(".model"):
        ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        ids = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    result = count_tokens(
        documents(spark, enumerate(texts)), BroadcastTokenizer(spark, path)
    )
    assert_same_rows(result.drop("text"), enumerate(map(len, ids)))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tokenizer, library_ids
):
    rows = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "n_tokens"),
        tokenizer,
    ).collect()
    assert_columns_preserved(rows)
    expected = [(doc_id, len(library_ids(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in rows], expected)
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
