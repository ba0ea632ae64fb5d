"""A semi-supervised document classifier based on co-training (Blum and Mitchell, 1998).

Two logistic regression models are trained on separate *views* of a document. The content view uses
words, punctuation, layout and compressibility. The page view uses only metadata, such as source
and declared language. In each round both models score every unlabelled document, and each model's
confident predictions become pseudo-labels for the other. A held-out set of labels is used to
calibrate each view and to blend the two into a single probability.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.functions.columns import deterministic_uniform
from couchvote.llm.arrays import sizes_to_offsets, hash_integers, owners, concat_ranges
from couchvote.llm.logistic import (
    INDEX_BITS,
    Weights,
    fit_platt_scaling,
    fit_weights,
    pack_features,
    sigmoid,
)
from couchvote.llm.texts import (
    with_computed_columns,
    split_normalized_words,
    to_terminated_bytes,
    whole_text,
)

VIEWS = ("content", "page")

# Character classes whose frequencies are used as layout features.
_LAYOUT_CHAR_CLASSES = ("\n", " ", string.ascii_uppercase, string.digits)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_LAYOUT_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_LAYOUT_CHAR_CLASSES),
    )
    for byte in range(256)
)
# The first content features are rates. Punctuation rates are indexed by ASCII code, and the lowest
# indices hold the repeated-word rate, the character class rates and the compression savings.
_N_RATES = 128
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
# Added to the denominators so that very short texts do not produce extreme rates.
_SMOOTHING_WORDS, _SMOOTHING_BYTES = 5, 30
# Feature value for a word or metadata value. Kept small so these are regularized more strongly.
_PRESENCE_VALUE = 0.125
# One in this many labelled texts is held out from training for calibration.
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Number of co-training rounds and limits on the training sample sizes.

    At most ``max_labelled`` labelled documents are sampled. In each round, each view contributes
    up to about ``max_exchanged`` pseudo-labels, sampled from the documents for which its predicted
    class has a probability of at least ``confidence``.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 10_000
    max_exchanged: int = 1_000
    seed: int = 0


class Classifier(NamedTuple):
    """One calibrated model per view, plus the weights and intercept that blend their log-odds.

    ``n_exchanged`` holds the number of pseudo-labels each view received in each round.
    """

    views: Sequence[Weights]
    blend: np.ndarray
    n_exchanged: Sequence[Sequence[int]] = ()


def _layout_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's ``_LAYOUT_CHAR_CLASSES`` rates and compression savings."""
    data, offsets = to_terminated_bytes(texts)
    sizes, class_rates = np.diff(offsets), []
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    for class_id in range(len(_LAYOUT_CHAR_CLASSES)):
        counts = np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), offsets)
        )
        class_rates.append(np.sqrt(2 * counts / (sizes + _SMOOTHING_BYTES)))
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [len(codec.compress(data[start:end])) for start, end in pairwise(offsets)]
    )
    return np.column_stack([*class_rates, 1 - compressed_sizes / sizes])


def _content_features(texts: pa.Array) -> pa.Array:
    """Build a sparse vector of hashed word-presence features and rate features for each text."""
    words = split_normalized_words(texts)
    word_rows = owners(words.bounds)
    n_words = np.diff(words.bounds)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(words.data))
    flat_indices = (
        owners(np.searchsorted(punct_positions, words.byte_bounds)) * _N_RATES
        + words.data[punct_positions]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _N_RATES).reshape(
        -1, _N_RATES
    )
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    counts[:, 0] = np.bincount(word_rows[1:][is_repeat], minlength=len(texts))
    rates = np.sqrt(counts / (n_words[:, None] + _SMOOTHING_WORDS))
    rates[:, 1 : len(_LAYOUT_CHAR_CLASSES) + 2] = _layout_features(texts)
    rate_rows, rate_cols = np.nonzero(rates > 0)
    indices = np.maximum(words.hashes >> (64 - INDEX_BITS), _N_RATES).view(np.int64)
    keys = np.sort(
        np.concatenate(
            [rate_rows << INDEX_BITS | rate_cols, word_rows << INDEX_BITS | indices]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    indices = keys & (2**INDEX_BITS - 1)
    values = np.full(len(keys), _PRESENCE_VALUE)
    values[indices < _N_RATES] = rates[rate_rows, rate_cols]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << INDEX_BITS)
    return pack_features(indices, values, offsets)


def _page_features(metadata: pa.Array) -> pa.Array:
    """Build a sparse vector for each page, with one feature per hashed metadata value."""
    offsets = sizes_to_offsets(metadata.value_lengths().to_numpy())
    hashes = hash_integers(
        metadata.flatten().to_numpy(), concat_ranges(0, np.diff(offsets))
    )
    return pack_features(
        hashes >> (64 - INDEX_BITS), np.full(len(hashes), _PRESENCE_VALUE), offsets
    )


def describe(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the features of both ``VIEWS`` for each row's full text.

    Null text is treated as empty, and null metadata as a category of its own. Other columns are
    ignored, and empty input gives empty output. Training scans the result several times, so
    persist it first.
    """
    metadata_hashes = F.array(
        *(F.xxhash64(F.col(name).cast("string")) for name in metadata_cols)
    )
    features_df = with_computed_columns(
        docs.select(
            "doc_id", "text", metadata_hashes.cast("array<bigint>").alias("metadata")
        ),
        lambda texts, metadata: (_content_features(texts), _page_features(metadata)),
        "content binary, page binary",
        [whole_text(), "metadata"],
    )
    return features_df.select("doc_id", F.xxhash64("text").alias("text_hash"), *VIEWS)


def _sample_labelled(
    features_df: DataFrame, doc_labels: DataFrame, max_rows: int
) -> pa.Table:
    """Collect features and ``label``, deduplicated by text so that copies are not overweighted."""
    by_text = features_df.join(F.broadcast(doc_labels), "doc_id").groupBy("text_hash")
    deduplicated = by_text.agg(
        F.avg("label").alias("label"), *(F.min(v).alias(v) for v in VIEWS)
    )
    return deduplicated.limit(max_rows).toArrow().sort_by("text_hash")


def _fit_classifier(
    training_sets: Sequence[pa.Table], held_out: pa.Table
) -> Classifier:
    labels = held_out["label"].to_numpy()
    view_models = []
    for view, table in zip(VIEWS, training_sets, strict=True):
        uncalibrated = fit_weights(table["features"], table["label"].to_numpy())
        slope, bias = fit_platt_scaling(
            uncalibrated.margins(held_out[view])[:, None], labels
        )
        view_models.append(
            Weights(
                slope * uncalibrated.intercept + bias,
                uncalibrated.indices,
                slope * uncalibrated.values,
            )
        )
    margins = [
        model.margins(held_out[view])
        for view, model in zip(VIEWS, view_models, strict=True)
    ]
    return Classifier(view_models, fit_platt_scaling(np.column_stack(margins), labels))


def _pseudo_labels(
    unlabelled: DataFrame,
    classifier: Classifier,
    config: CoTrainingConfig,
    round_index: int,
) -> list[pa.Table]:
    """Sample ``features, label`` rows for each view from the other view's confident predictions.

    Documents for which the two views confidently predict opposite classes are excluded.
    """

    def confident_label(view: str) -> Column:
        probability = F.col(f"guess_{view}")
        return F.when(probability >= config.confidence, 1.0).when(
            1 - probability >= config.confidence, 0.0
        )

    label_exprs = [
        F.when(F.coalesce(student, teacher) == teacher, teacher)
        for student, teacher in permutations(map(confident_label, VIEWS))
    ]
    scored = score(unlabelled, {"guess": classifier})
    candidate_counts = scored.agg(*map(F.count, label_exprs)).first()
    random_value = deterministic_uniform(
        config.seed, f"exchange {round_index}", "text_hash"
    )
    candidates = (
        F.struct(
            F.lit(view).alias("view"),
            F.col(view).alias("features"),
            F.when(random_value * n < config.max_exchanged, label_expr).alias("label"),
        )
        for view, label_expr, n in zip(
            VIEWS, label_exprs, candidate_counts, strict=True
        )
    )
    sampled = scored.select("text_hash", F.inline(F.array(*candidates))).filter(
        "label IS NOT NULL"
    )
    deduplicated = sampled.groupBy("view", "text_hash").agg(
        F.min(F.struct("features", "label")).alias("row")
    )
    table = (
        deduplicated.select("view", "text_hash", "row.*").toArrow().sort_by("text_hash")
    )
    return [
        table.filter(pc.field("view") == view).select(["features", "label"])
        for view in VIEWS
    ]


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> Classifier:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    Only some documents need a label. Labels that are null, have a null id or match no document are
    ignored, and conflicting labels are averaged. With no labels, every document scores 0.5.
    """
    spark = features_df.sparkSession
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    # Pre-filter so that the sort only processes a small multiple of the sample size.
    random_value = deterministic_uniform(config.seed, "labelled", "doc_id")
    candidates = doc_labels.filter(
        random_value * doc_labels.count() < 2 * config.max_labelled + 100
    )
    doc_labels = spark.createDataFrame(
        candidates.orderBy(random_value).limit(config.max_labelled).toArrow()
    )
    sample = _sample_labelled(features_df, doc_labels, config.max_labelled)
    is_held_out = sample["text_hash"].to_numpy() % _CALIBRATION_MODULUS == 0
    held_out = sample.filter(is_held_out)
    train_split = sample.filter(~is_held_out)
    training_sets = [
        pa.table({"features": train_split[view], "label": train_split["label"]})
        for view in VIEWS
    ]
    unlabelled = features_df.join(F.broadcast(doc_labels), "doc_id", "left_anti")
    classifier = _fit_classifier(training_sets, held_out)
    n_exchanged = []
    for round_index in range(config.rounds):
        pseudo_labelled = _pseudo_labels(unlabelled, classifier, config, round_index)
        n_exchanged.append([len(table) for table in pseudo_labelled])
        if not any(n_exchanged[-1]):
            break
        training_sets = [
            pa.concat_tables([existing, new.cast(existing.schema)])
            for existing, new in zip(training_sets, pseudo_labelled, strict=True)
        ]
        classifier = _fit_classifier(training_sets, held_out)
    return classifier._replace(n_exchanged=n_exchanged)


def score(features_df: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Add a ``<name>`` column with each classifier's predicted probability of label 1.

    ``<name>_content`` and ``<name>_page`` hold the per-view probabilities. Duplicate rows are
    preserved, ids are not used, and empty input gives empty output. Existing columns with the same
    names are overwritten.
    """
    models = list(classifiers.values())

    def predict_probabilities(*features: pa.Array) -> list[np.ndarray]:
        logits = []
        for view_models, blend, _ in models:
            margins = [
                model.margins(view_features)
                for model, view_features in zip(view_models, features, strict=True)
            ]
            logits += [blend[:-1] @ margins + blend[-1], *margins]
        return [sigmoid(logit) for logit in logits]

    score_cols = [
        name + suffix
        for name in classifiers
        for suffix in ("", *(f"_{v}" for v in VIEWS))
    ]
    return with_computed_columns(
        features_df,
        predict_probabilities,
        ", ".join(f"{col} double" for col in score_cols),
        VIEWS,
    )
