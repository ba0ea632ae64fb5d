"""Cached tokenization that matches the tokenizer library exactly but runs several times faster.

A byte-level BPE tokenizer first splits a text into *pre-tokens*, roughly words, and encodes each
independently. Most pre-tokens recur, so each worker caches the library's output for those it has
seen. Other tokenizer types encode each text as a single piece, through the same cache.
"""

import json
import os
import unicodedata
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from couchvote.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    hash_spans,
    concat_ranges,
    to_binary_array,
)
from couchvote.llm.texts import with_computed_columns, classify_bytes

EOS_TOKEN_ID = 2

# A worker's cache is reset when it exceeds this many pre-tokens or ids, about 50 MB in total.
_CACHED_PIECES, _CACHED_IDS = 2**20, 2**22

_LETTER, _NUMBER, _SYMBOL, _UNSURE, _SPACE = range(5)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


class HashTable(NamedTuple):
    """A vectorized linear-probing hash table from nonzero 64-bit hashes to nonzero integers."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room(cls, n_entries: int, dtype: DTypeLike) -> "HashTable":
        """Create an empty table that holds ``n_entries`` at a load factor of at most 0.5."""
        n_slots = 2 << (max(n_entries, 1) - 1).bit_length()
        return cls(np.zeros(n_slots, np.uint64), np.zeros(n_slots, dtype))

    def _first_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) >> 1) & (len(self.keys) - 1)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        slots = self._first_slots(hashes)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != hashes) & (slot_keys != 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & (len(self.keys) - 1)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != hashes[pending]) & (slot_keys != 0)]
        return self.values[slots]

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The hashes must be distinct and not already in the table."""
        slots = self._first_slots(hashes)
        while len(hashes):
            is_free = self.keys[slots] == 0
            self.keys[slots[is_free]] = hashes[is_free]
            is_inserted = self.keys[slots] == hashes
            self.values[slots[is_inserted]] = values[is_inserted]
            hashes = hashes[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) & (len(self.keys) - 1)


class Pieces(NamedTuple):
    """Byte spans of ``data`` that the tokenizer encodes independently of each other."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def between(cls, data: np.ndarray, split_points: np.ndarray) -> "Pieces":
        """Create pieces from the spans between consecutive ``split_points``."""
        return cls(
            data,
            split_points[:-1],
            split_points[1:],
            hash_spans(data, split_points[:-1], split_points[1:]) | 1,
        )

    def take(self, indices: np.ndarray) -> "Pieces":
        """Return the pieces at the given indices."""
        return type(self)(
            self.data, self.starts[indices], self.ends[indices], self.hashes[indices]
        )


def _char_class(char: str) -> int:
    """Return the pre-tokenizer character class of ``char``.

    Apostrophes may begin a contraction, and Unicode versions disagree on newer characters. Text is
    only split next to these at whitespace, which defers the decision to the tokenizer library.
    """
    category = unicodedata.category(char)
    if char in "\t\n\v\f\r\x85" or category[0] == "Z":
        return _SPACE
    if (
        char == "'"
        or category[0] == "C"
        or category != unicodedata.ucd_3_2_0.category(char)
    ):
        return _UNSURE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _SYMBOL)


def _pre_token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token starts, with one entry per byte and one for the end."""
    classes = classify_bytes(data, _char_class)
    prev_class, next_class = classes[:-1], classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_unambiguous = (prev_class < _UNSURE) & (next_class < _UNSURE)
    is_start[1:-1] = (prev_class != next_class) & (
        is_unambiguous | (next_class == _SPACE)
    )
    # Split off a whitespace run's last character: a space joins the next word, others stand alone.
    follows_space = np.zeros(len(data) + 1, bool)
    follows_space[1:-1] = (
        (prev_class == _SPACE) & (next_class != _SPACE) & (data[:-1] < 0x80)
    )
    follows_space[bounds] = False
    is_start[:-1] |= follows_space[1:]
    is_start[1:] |= follows_space[1:] & (data != ord(" "))
    return is_start


class Encoder:
    """A tokenizer with a bounded cache, loaded from the suffix and content of its file."""

    def __init__(self, suffix: str, content: bytes):
        self._cuts_texts, self._added_tokens = False, []
        if suffix == ".model":
            import sentencepiece

            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.n_ids = self._library.vocab_size()
        else:
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self.n_ids = max(self._library.get_vocab().values()) + 1
            config = json.loads(content)
            pre_tokenizer = config["pre_tokenizer"] or {}
            self._added_tokens = [token["content"] for token in config["added_tokens"]]
            self._cuts_texts = (
                config["normalizer"] is None
                and pre_tokenizer.get("type") == "ByteLevel"
                and pre_tokenizer.get("use_regex", True)
                and not pre_tokenizer["add_prefix_space"]
            )
        self._start_cache(0)

    def _start_cache(self, n_pieces: int) -> None:
        # Each entry packs a piece's pool offset (high 32 bits, never 0) and token count (low 32).
        self._room = max(_CACHED_PIECES, n_pieces)
        self._entries = HashTable.with_room(self._room, np.int64)
        self._pool, self._n_pooled = np.zeros(_CACHED_IDS, np.uint32), 1

    def cut(self, texts: pa.Array) -> tuple[Pieces, np.ndarray]:
        """Split texts into pieces with per-text offsets. Texts with a special token stay whole."""
        data, bounds = from_binary_array(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            is_start = _pre_token_starts(data, bounds)
            raw_bytes = data.tobytes()
            for token in (
                token for token in self._added_tokens if token.encode() in raw_bytes
            ):
                for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                    is_start[bounds[text_idx] : bounds[text_idx + 1]] = False
        is_start[bounds] = True
        split_points = np.flatnonzero(is_start)
        return Pieces.between(data, split_points), np.searchsorted(split_points, bounds)

    def _ask_library(self, pieces: Pieces) -> tuple[list[int], np.ndarray]:
        data = pieces.data.tobytes()
        spans = zip(pieces.starts.tolist(), pieces.ends.tolist(), strict=True)
        strings = [data[start:end].decode() for start, end in spans]
        if isinstance(self._library, tokenizers.Tokenizer):
            encoded = self._library.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            return encoded.ids, np.bincount(
                np.array(encoded.word_ids, int), minlength=len(strings)
            )
        id_lists = self._library.encode(strings, num_threads=1)
        return list(chain.from_iterable(id_lists)), np.array(
            [len(ids) for ids in id_lists]
        )

    def _locate(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's pool offset and token count, encoding and caching any misses."""
        if len(pieces.hashes) > self._room or self._n_pooled > _CACHED_IDS:
            self._start_cache(len(pieces.hashes))
        entries = self._entries.get(pieces.hashes)
        cache_misses = np.flatnonzero(entries == 0)
        if len(cache_misses):
            unique_misses = np.unique_all(pieces.hashes[cache_misses])
            ids, lengths = self._ask_library(
                pieces.take(cache_misses[unique_misses.indices])
            )
            pool_offsets = self._n_pooled + sizes_to_offsets(lengths)
            if pool_offsets[-1] > len(self._pool):
                self._pool = np.resize(self._pool, pool_offsets[-1])
            self._pool[pool_offsets[0] : pool_offsets[-1]] = ids
            new_entries = pool_offsets[:-1] << 32 | lengths
            self._entries.add(unique_misses.values, new_entries)
            self._room, self._n_pooled = self._room - len(lengths), pool_offsets[-1]
            entries[cache_misses] = new_entries[unique_misses.inverse_indices]
        return entries >> 32, entries & (2**32 - 1)

    def lengths(self, pieces: Pieces) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return self._locate(pieces)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a ragged array."""
        pieces, bounds = self.cut(texts)
        starts, lengths = self._locate(pieces)
        return (
            self._pool[concat_ranges(starts, lengths)],
            sizes_to_offsets(lengths)[bounds],
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts like ``encode``, appending ``end_id`` to each."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class BroadcastTokenizer:
    """A ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file, broadcast to executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or default_tokenizer_path())
        self._state = spark.sparkContext.broadcast(
            {"file": (file.suffix, file.read_bytes())}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["file"])
        return state["encoder"]

    def narrowest_dtype(self, end_id: int = EOS_TOKEN_ID) -> str:
        """Return the smallest little-endian unsigned dtype that fits every token id."""
        return "<u2" if max(self.encoder().n_ids - 1, end_id) < 2**16 else "<u4"


def with_token_ids(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int = EOS_TOKEN_ID,
    dtype: str = "<u4",
) -> DataFrame:
    """Add a binary ``ids`` column: the full text's token ids plus ``end_id``, packed as ``dtype``.

    A null text is treated as empty. No other tokens are added, and special tokens within a text
    follow the tokenizer library's default handling.
    """

    def encode_slice(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = tokenizer.encoder().encode_documents(texts, end_id)
        if ids.max(initial=0) > np.iinfo(dtype).max:
            raise ValueError(f"token id {ids.max()} does not fit {dtype}")
        return [to_binary_array(ids.astype(dtype, copy=False), bounds)]

    return with_computed_columns(docs, encode_slice, "ids binary")
