"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Typical word lengths and symbol rates differ between German and English, or between a forum and a
journal. Each *stratum*, a (language, source) pair, therefore gets a KLL quantile sketch of every
signal, and a document fails if it is an outlier within its stratum. The sketches are mergeable, so
several crawls can be combined, and strata with too few documents fall back to language-level and
then corpus-level thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.functions.columns import hash_bucket
from couchvote.llm.texts import let, whole_text, with_fields
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import frees_scratch, materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

_SPACES, _WINDOW_WORDS = " \t\n\v\f\r", 5
# Quantiles for a stratum's centre and spread. They tolerate up to 20% junk in either tail.
_BULK_QUANTILES = (0.2, 0.5, 0.8)
# Sketches are exact up to this many values. Beyond that, the rank error is about 0.3%.
_SKETCH_SIZE = 1024
# Number of partial merges computed before the final sketch merge.
_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two count columns, ``count / per``."""

    name: str
    count: str
    per: str
    can_be_too_low: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("punctuation", "n_punctuation", "word_chars"),
)


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, char_class, ""))


def _combine_hashes(left: Column, n_left: int, right: Column, n_right: int) -> Column:
    """Combine 64-bit n-gram hashes of two lengths into those of length ``n_left + n_right``."""
    n_ngrams = F.size(right) - n_left
    return F.zip_with(
        F.slice(left, 1, n_ngrams),
        F.slice(right, n_left + 1, n_ngrams),
        lambda prefix, suffix: F.shiftleft(prefix, n_right).bitwiseXOR(suffix),
    )


def _window_hashes(hashes: Column) -> Column:
    """Hash every five-word window by combining unigram, bigram and 4-gram hashes."""
    fourgrams = let(
        _combine_hashes(hashes, 1, hashes, 1),
        lambda bigrams: _combine_hashes(bigrams, 2, bigrams, 2),
    )
    return _combine_hashes(fourgrams, 4, hashes, 1)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_windows, i - 1)
            next_entry = F.get(sorted_windows, i + 1)
            return (entry.hash == prev_entry.hash) | (entry.hash == next_entry.hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _build_counts_struct(
    text: Column, pieces: Column, lines: Column, rest: Column, hashes: Column
) -> Column:
    n_repeat_words = let(_window_hashes(hashes), _count_words_in_repeats)
    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.length(text) - (F.size(pieces) - 1),
        "n_symbols": _count_matching_chars(rest, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(hashes) > _WINDOW_WORDS, n_repeat_words
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_capitals": _count_matching_chars(rest, r"\p{Lu}"),
        "n_punctuation": _count_matching_chars(rest, r"\p{P}"),
    }
    return F.struct(
        *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )


def _compute_text_counts(text: Column) -> Column:
    """Compute a struct of ``COUNT_COLUMNS`` for a text.

    Regexes are slow, so lowercase ASCII letters and spaces are stripped before counting matches.
    """
    normalized = reduce(
        lambda acc, space: F.replace(acc, F.lit(space), F.lit(" ")), _SPACES[1:], text
    )
    text_parts = F.struct(
        F.split(normalized, " ").alias("pieces"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACES}]")).alias(
            "lines"
        ),
        F.regexp_replace(text, "[a-z ]+", "").alias("rest"),
    )

    def compute_counts(parts: Column) -> Column:
        hashes = F.transform(
            F.array_remove(parts.pieces, ""), lambda word: F.xxhash64(word)
        )
        return let(
            hashes,
            partial(_build_counts_struct, text, parts.pieces, parts.lines, parts.rest),
        )

    return let(text_parts, compute_counts)


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and a ``base_failed`` flag, computed from each row's full text.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in five-word windows that occur more than once. A text fails the base rule if it has fewer than
    ten words or over 20% of its words are in such windows. Null or empty texts get zero counts and
    fail. Empty input gives empty output. Existing columns with the same names are overwritten.
    """
    # Emit the counts from a generator so that Spark does not recompute them in downstream filters.
    with_counts = with_fields(
        docs,
        F.explode(F.transform(F.array(whole_text()), _compute_text_counts)),
        COUNT_COLUMNS,
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return with_counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _signal_ratio(signal: Signal) -> Column:
    return F.try_divide(signal.count, signal.per)


def _stratum_ids() -> list[Column]:
    """Return a row's stratum-, language- and corpus-level ids. Null is treated as its own value."""
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    scopes = ([lang, source], [lang], [])
    return [
        F.xxhash64(F.to_json(F.array(F.lit("stratum"), *scope))) for scope in scopes
    ]


def sketch_signals(
    counts_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build KLL sketches of the signals and their denominators by ``lang`` and ``source``.

    Only rows that pass the base rule are included. The grouping key is salted, so a stratum that
    spans many partitions yields several rows and no single task has to merge all of it. Results
    for several corpora can be stored, and their union passed to ``derive_thresholds``.
    """
    values = {signal.per: F.col(signal.per) for signal in signals}
    values |= {signal.name: _signal_ratio(signal) for signal in signals}
    sketches = (
        F.kll_sketch_agg_float(value.cast("float"), _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    )
    salt = (F.spark_partition_id() % _MERGE_PARTITIONS).alias("team")
    return (
        counts_df.filter(~F.col("base_failed"))
        .groupBy("lang", "source", salt)
        .agg(*sketches)
    )


@frees_scratch
def derive_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 6.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return ``stratum_id, limits`` at stratum, language and corpus level.

    Groups with fewer than ``min_docs`` documents are omitted. A signal may deviate from its median
    by ``reach`` times the spread. The spread combines the distance from the median to the quantile
    on that side with the sampling noise of a count in a median-sized text. Only the noise term
    remains when most texts have a count of 0. All statistics come from the stratum's sketches.
    Unlike a percentile cutoff, these limits reject nothing in a stratum that is entirely clean.
    """

    def get_quantile(name: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_float(name, F.lit(rank))

    def compute_limits(signal: Signal) -> Column:
        low, median, high = (
            get_quantile(signal.name, rank) for rank in _BULK_QUANTILES
        )
        median_size = get_quantile(signal.per, 0.5)
        sampling_noise = F.sqrt(median * median_size + 1) / median_size
        below, above = (
            reach * F.hypot(distance, sampling_noise)
            for distance in (median - low, high - median)
        )
        fields = {"median": median, "below": below, "above": above, "size": median_size}
        return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            signal.name
        )

    sketch_cols = list(
        dict.fromkeys(name for signal in signals for name in (signal.per, signal.name))
    )
    merge_aggs = [
        F.kll_merge_agg_float(name, _SKETCH_SIZE).alias(name) for name in sketch_cols
    ]
    merged = (
        sketches.withColumn("stratum_id", F.explode(F.array(*_stratum_ids())))
        .groupBy("stratum_id", hash_bucket(_MERGE_PARTITIONS, "lang", "source", "team"))
        .agg(*merge_aggs)
        .groupBy("stratum_id")
        .agg(*merge_aggs)
        .filter(F.kll_sketch_get_n_float(sketch_cols[0]) >= min_docs)
    )
    return merged.select(
        "stratum_id", F.struct(*map(compute_limits, signals)).alias("limits")
    )


def apply_thresholds(
    counts_df: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add ``outliers``, the names of the signals outside their limits, and a ``kept`` flag.

    A row is kept if it passes the base rule and has no outliers. Limits are inclusive. Ratios are
    noisy for short texts, so the limits widen for texts shorter than their stratum's median. A null
    language or source forms its own stratum. If there are no thresholds, only the base rule
    applies. Duplicate rows are preserved, ids are not used, and empty input gives empty output.
    Existing columns with the same names are overwritten. Sketches of more than 1,024 values are
    randomized, so results for values very close to a limit can differ between runs.
    """
    # Resolve fallbacks on the few distinct strata, so the full dataset is only joined once.
    scopes = [f"scope_{depth}" for depth in range(3)]
    strata = materialize(counts_df.select(*_stratum_ids()).toDF(*scopes).distinct())
    for scope in scopes:
        strata = skew_aware_join(
            strata, thresholds.toDF(scope, f"limits_{scope}"), scope, "left"
        )
    most_specific_limits = F.coalesce(*(f"limits_{scope}" for scope in scopes))
    stratum_limits = materialize(
        strata.select(scopes[0], most_specific_limits).toDF("stratum", "limits")
    )

    def is_outlier(signal: Signal) -> Column:
        limits = F.col("limits")[signal.name]
        noise_scale = F.sqrt(
            F.greatest(F.try_divide(limits.size, f"row.{signal.per}"), F.lit(1.0))
        )
        deviation = (F.col("values")[signal.name] - limits.median) / noise_scale
        return (deviation > limits.above) | (
            F.lit(signal.can_be_too_low) & (-deviation > limits.below)
        )

    rows = counts_df.drop("outliers", "kept").select(
        F.struct("*").alias("row"),
        F.struct(
            *(_signal_ratio(signal).alias(signal.name) for signal in signals)
        ).alias("values"),
        _stratum_ids()[0].alias("stratum"),
    )
    outliers = F.array_compact(
        F.array(*(F.when(is_outlier(s), s.name) for s in signals))
    )
    with_outliers = skew_aware_join(rows, stratum_limits, "stratum", "left").select(
        "row.*", outliers.alias("outliers")
    )
    return with_outliers.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )
