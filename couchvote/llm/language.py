"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same size and hash
functions and are interleaved, with one bit per language in every slot, so a few lookups return
the bitmask of all languages that contain an n-gram. A text is assigned the language with the
most hits, after correcting for each filter's expected false positives.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couchvote.llm.arrays import hash_integers, segment_sums, window_sums
from couchvote.llm.texts import (
    with_computed_columns,
    classify_bytes,
    decode_code_points,
    limit_batch_size,
    iter_slices,
    to_terminated_bytes,
    whole_text,
)
from couchvote.runtime import materialize, scratch_scope

UNDETERMINED = "und"

# During counting, the low bits of each n-gram hash store the language index.
_LANGUAGE_BITS = 10
MAX_LANGUAGES = 2**_LANGUAGE_BITS
# Bit offsets into the n-gram hash from which each hash function takes its slot index.
_SLOT_SHIFTS = (10, 26, 42)
_SLOTS_PER_GRAM = 12
_MAX_SLOTS = 2**22
_MAX_FILTER_BYTES = 64 * 2**20
# Above this many buffered counts, a task merges them and flushes if over half the limit remains.
_MAX_BUFFERED_COUNTS = 2**20

_OTHER, _MARK, _LETTER = range(3)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``languages[i]`` uses bit ``i % 8`` of ``masks[i // 8, slot]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def _classify_char(char: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(char)[0], _OTHER)


def _extract_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's hash and text index, and a mask of the texts that contain a letter.

    N-grams are extracted from the lowercased words, padded and separated by single spaces.
    """
    data, offsets = to_terminated_bytes(
        pc.utf8_lower(pc.utf8_replace_slice(texts, 0, 0, " "))
    )
    char_classes = classify_bytes(data, _classify_char)
    in_word = char_classes != _OTHER
    normalized = np.where(in_word, data, np.uint8(ord(" ")))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    chars = decode_code_points(normalized[keep_mask]).astype(np.uint64)
    n_chars = segment_sums(keep_mask & (normalized & 0xC0 != 0x80), offsets)
    char_text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), n_chars)
    hashes, text_ids = [], []
    for order in orders:
        windows = window_sums(chars, order)
        in_same_text = char_text_ids[: len(windows)] == char_text_ids[order - 1 :]
        hashes.append(hash_integers(windows[in_same_text]))
        text_ids.append(char_text_ids[: len(windows)][in_same_text])
    return (
        np.concatenate(hashes),
        np.concatenate(text_ids),
        segment_sums(char_classes == _LETTER, offsets, bool),
    )


def _count_ngrams(
    labelled: DataFrame, languages: Sequence[str], orders: Sequence[int]
) -> DataFrame:
    """Count n-gram occurrences per language, returning ``gram, language, n``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            batch_lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            )
            for texts, lang_ids in iter_slices(
                batch["text"], batch_lang_ids.cast(pa.uint64())
            ):
                hashes, text_ids, _ = _extract_ngrams(texts, orders)
                keys = (
                    hashes >> _LANGUAGE_BITS << _LANGUAGE_BITS
                    | lang_ids.to_numpy()[text_ids]
                )
                buffer.append(
                    pa.table([*np.unique_counts(keys.view(np.int64))], ["key", "n"])
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    limit_batch_size(labelled.sparkSession)
    counts = (
        labelled.mapInArrow(count_partition, "key bigint, n bigint")
        .groupBy("key")
        .sum("n")
    )
    return counts.select(
        F.col("key").bitwiseAND(-MAX_LANGUAGES).alias("gram"),
        F.col("key").bitwiseAND(MAX_LANGUAGES - 1).cast("int").alias("language"),
        F.col("sum(n)").alias("n"),
    )


def _build_filters(
    ngrams: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-sliced filters and false positive rates for ``gram, language`` rows."""
    n_bytes = -(-n_languages // 8)
    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    target_slots = min(
        2 * _SLOTS_PER_GRAM * max_ngrams,
        _MAX_SLOTS,
        _MAX_FILTER_BYTES // max(n_bytes, 1),
    )
    n_slots = 1 << max(target_slots.bit_length() - 1, 6)
    slots = (
        F.shiftrightunsigned("gram", shift).bitwiseAND(n_slots - 1)
        for shift in _SLOT_SHIFTS
    )
    set_bits = (
        ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    )
    lang_ids, word_indices, bits = (
        column.to_numpy() for column in set_bits.toArrow().columns
    )
    filters = np.zeros((n_languages, n_slots // 64), "<i8")
    filters[lang_ids, word_indices] = bits
    masks = np.zeros((n_bytes, n_slots), np.uint8)
    for lang_id, packed in enumerate(filters.view(np.uint8)):
        masks[lang_id // 8] |= np.unpackbits(packed, bitorder="little") << lang_id % 8
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / n_slots
    return masks, fill_ratios ** len(_SLOT_SHIFTS)


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_frequency: float = 2e-6,
    min_relative_frequency: float = 0.125,
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if it meets two thresholds. It must make up at least
    ``min_frequency`` of that language's n-grams, which bounds the vocabulary size. Its frequency
    must also be at least ``min_relative_frequency`` times its highest frequency in any language,
    which filters out quotations and mislabelled texts. Rows are not deduplicated.
    The filters use at most 64 MB. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(F.col("lang").cast("string"), whole_text().alias("text"))
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in lang_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    with scratch_scope(docs.sparkSession):
        counts = materialize(_count_ngrams(labelled, languages, orders))
        totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
        frequency = F.col("n") / F.col("total")
        selected = (
            counts.join(F.broadcast(totals), "language")
            .filter(frequency >= min_frequency)
            .withColumn("top_share", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency >= min_relative_frequency * F.col("top_share"))
        )
        masks, fp_rates = _build_filters(
            materialize(selected.select("gram", "language")), len(languages)
        )
    return LanguageFilters(languages, orders, masks, fp_rates)


def _popcounts(
    masks: np.ndarray, hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the n-grams that hit each language's filter, for each of the ``n_texts`` texts."""
    slots = [
        (hashes.view(np.int64) >> shift) & (masks.shape[1] - 1)
        for shift in _SLOT_SHIFTS
    ]
    hits = np.zeros((n_texts, len(masks), 8))
    for block_index, filter_block in enumerate(masks):
        lang_bitmasks = np.bitwise_and.reduce([filter_block[slot] for slot in slots])
        bitmask_counts = np.bincount(
            text_ids * 256 + lang_bitmasks, minlength=n_texts * 256
        )
        hits[:, block_index] = bitmask_counts.reshape(n_texts, 256) @ _BYTE_TO_BITS
    return hits.reshape(n_texts, 8 * len(masks))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text.

    The score is the fraction of the text's n-grams found in the language's filter, from 0 to 1; a
    low score suggests a language not seen in training. Ties are broken by most training rows, then
    by name. Null texts and texts without letters get ``und`` and 0, as do all texts if the model
    has no languages. Duplicate rows are preserved, empty input yields empty output, and existing
    columns with the same names are overwritten. No shuffle is required.
    """
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)
    labels = [*filters.languages, UNDETERMINED]
    orders = filters.orders
    fp_rates = filters.false_positive_rates

    def predict_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        hashes, text_ids, has_letter = _extract_ngrams(texts, orders)
        hits = _popcounts(broadcast_masks.value, hashes, text_ids, len(texts))[
            :, : len(fp_rates)
        ]
        ngram_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
        scores = np.clip(
            (hits / ngram_counts[:, None] - fp_rates) / (1 - fp_rates), 0, 1
        )
        scores = np.column_stack([scores, np.zeros(len(texts))])
        best = np.where(has_letter, scores.argmax(axis=1), len(fp_rates))
        return pa.array(labels).take(best), scores[np.arange(len(texts)), best]

    return with_computed_columns(docs, predict_batch, "lang_pred string, score double")
