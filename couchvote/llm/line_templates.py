"""Boilerplate line removal by template mining with a fixed-depth parse tree.

The tree is modelled on log parsers such as Drain (He et al., 2017). Variable-like tokens are
masked to give a line's *signature* (the ``wording`` column). A line is routed to a *leaf* by its
token count and leading tokens, and is assigned the template of a more frequent signature in that
leaf that differs in only a few positions. For example, ``Posted by Ann on 3 May`` and
``Posted by Bo on 12 May`` share a template.

Log parsers compare a line with every template in its leaf. Here, if k tokens may differ, token
positions are split round-robin into k + 1 *parts*, so by the pigeonhole principle two matching
signatures agree on a whole part. Parts serve as blocking keys: a signature is compared only with
the *exemplar* of each of its parts, the most frequent signature containing that part. This takes
linear time regardless of line length or leaf size, and no task has to hold an entire leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.llm.arrays import (
    sizes_to_offsets,
    hash_integers,
    owners,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from couchvote.llm.bloom import build_filter, probe_hashes, bloom_filtered_join
from couchvote.llm.texts import (
    Words,
    with_computed_columns,
    let,
    limit_batch_size,
    iter_slices,
    split_on_whitespace,
    text_key,
    whole_text,
)
from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import frees_scratch, materialize

# Per line: line number, signature hash, shared part hashes and, if any part is shared, token hashes.
_LINES_SCHEMA = (
    "lines array<struct<line: int, wording: bigint, n_tokens: bigint, n_free: bigint,"
    " parts: array<bigint>, tokens: array<int>>>"
)
# Lines with a smaller fraction of constant tokens are data, such as table rows, and are not masked.
_MIN_UNMASKED_SHARE = 1 / 3


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for matching lines to templates and deciding when a template is recurring.

    ``similarity`` is the fraction of a line's unmasked tokens that must match. A template is
    recurring if it appears in ``min_docs`` distinct texts, or if its repeats after the first text
    total at least ``repeated_tokens`` tokens, since longer lines are less likely to match by
    chance. If ``repeated_tokens`` is ``None``, ``min_docs`` applies regardless of line length.
    With ``count_copies``, a text counts once for each document that contains it.
    """

    min_docs: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    repeated_tokens: int | None = 50
    count_copies: bool = False

    def __post_init__(self):
        if self.leading_tokens < 1 or self.min_docs < 2 or not 0 < self.similarity <= 1:
            raise ValueError(
                f"leading_tokens, min_docs or similarity is out of range: {self}"
            )

    def n_free(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of mismatches allowed among ``n_tokens`` tokens."""
        return n_tokens - np.ceil(np.round(self.similarity * n_tokens, 9)).astype(
            np.int64
        )

    def recurs(self, n_texts: Column) -> Column:
        """Return whether a template of length ``n_tokens`` seen in ``n_texts`` is recurring."""
        is_frequent = n_texts >= self.min_docs
        if self.repeated_tokens is None:
            return is_frequent
        return is_frequent | ((n_texts - 1) * F.col("n_tokens") >= self.repeated_tokens)


class _TokenizedLines(NamedTuple):
    """The non-blank lines of a batch of texts, with ragged arrays of their tokens and parts.

    Each token is hashed with its position, or is 0 if masked. Signature hashes (``wordings``) are
    odd and part hashes are even.
    """

    texts: np.ndarray
    numbers: np.ndarray
    wordings: np.ndarray
    n_free: np.ndarray
    tokens: np.ndarray
    token_bounds: np.ndarray
    parts: np.ndarray
    part_bounds: np.ndarray


def _is_variable_token(words: Words) -> np.ndarray:
    """Flag tokens containing a digit, ``@`` or ``/``: numbers, dates, addresses, URLs and paths."""
    data = words.data
    marker_offsets = np.flatnonzero(
        (data >= ord("/")) & (data <= ord("9")) | (data == ord("@"))
    )
    is_variable = np.zeros(len(words.starts), bool)
    is_variable[np.searchsorted(words.starts, marker_offsets, side="right") - 1] = True
    return is_variable


def _split(texts: pa.Array, tree: TemplateConfig) -> _TokenizedLines:
    words = split_on_whitespace(texts)
    line_starts = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    text_offsets = np.searchsorted(line_starts, words.byte_bounds)
    n_tokens = np.diff(np.searchsorted(words.starts, line_starts))
    non_blank = np.flatnonzero(n_tokens)
    line_ids = (
        owners(text_offsets)[non_blank],
        concat_ranges(0, np.diff(text_offsets))[non_blank],
    )
    n_tokens, offsets = n_tokens[non_blank], sizes_to_offsets(n_tokens[non_blank])

    is_variable = _is_variable_token(words)
    positions = concat_ranges(0, n_tokens)
    is_prose = segment_sums(~is_variable, offsets) >= _MIN_UNMASKED_SHARE * n_tokens
    is_unmasked = ~(is_variable & np.repeat(is_prose, n_tokens))
    tokens = hash_integers(words.hashes, positions) * is_unmasked
    signatures = (
        hash_integers(segment_sums(tokens, offsets, np.uint64), n_tokens).view(np.int64)
        | 1
    )

    leaves = hash_integers(
        segment_sums(tokens * (positions < tree.leading_tokens), offsets, np.uint64),
        n_tokens,
    )
    n_parts = tree.n_free(n_tokens) + 1
    parts = np.repeat(leaves, n_parts)
    part_offsets = sizes_to_offsets(n_parts)
    part_indices = np.repeat(part_offsets[:-1], n_tokens) + positions % np.repeat(
        n_parts, n_tokens
    )
    np.add.at(parts, part_indices, tokens)
    n_free = tree.n_free(segment_sums(is_unmasked, offsets))
    parts = hash_integers(parts).view(np.int64) & ~1
    return _TokenizedLines(
        *line_ids, signatures, n_free, tokens, offsets, parts, part_offsets
    )


def _build_shared_key_filter(docs: DataFrame, tree: TemplateConfig) -> np.ndarray:
    """Build a Bloom filter of repeated signatures and of parts shared by distinct signatures."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (chunk for batch in batches for chunk in iter_slices(batch[0])):
            lines = _split(texts, tree)
            line_tags = (lines.wordings >> 32).astype(np.int32)
            key_tags = np.append(
                line_tags, np.repeat(line_tags, np.diff(lines.part_bounds))
            )
            yield pa.record_batch(
                {"key": np.append(lines.wordings, lines.parts), "tag": key_tags}
            )

    limit_batch_size(docs.sparkSession)
    per_key = (
        docs.select(whole_text())
        .mapInArrow(extract_keys, "key bigint, tag int")
        .groupBy("key")
    )
    is_shared = F.expr(
        "if(key % 2 = 0, min(tag) < max(tag), count(*) > 1) AS is_shared"
    )
    return build_filter(
        materialize(per_key.agg(is_shared).filter("is_shared")), F.col("key")
    )


def _parse(
    texts: pa.Array, tree: TemplateConfig, shared_keys: np.ndarray
) -> list[pa.Array]:
    """Parse texts into ``_LINES_SCHEMA``, keeping lines that may share a signature or a part."""
    lines = _split(texts, tree)
    shared_parts = probe_hashes(shared_keys, lines.parts)
    n_shared = np.diff(np.searchsorted(shared_parts, lines.part_bounds))
    candidates = np.union1d(
        np.flatnonzero(n_shared), probe_hashes(shared_keys, lines.wordings)
    )
    n_tokens = np.diff(lines.token_bounds)[candidates]
    n_output_tokens = n_tokens * (n_shared[candidates] > 0)
    tokens = lines.tokens[
        concat_ranges(lines.token_bounds[candidates], n_output_tokens)
    ].astype(np.int32)
    fields = {
        "line": lines.numbers[candidates].astype(np.int32),
        "wording": lines.wordings[candidates],
        "n_tokens": n_tokens,
        "n_free": lines.n_free[candidates],
        "parts": to_list_array(
            lines.parts[shared_parts], sizes_to_offsets(n_shared[candidates])
        ),
        "tokens": to_list_array(tokens, sizes_to_offsets(n_output_tokens)),
    }
    text_offsets = np.searchsorted(lines.texts[candidates], np.arange(len(texts) + 1))
    return [to_list_array(pa.record_batch(fields).to_struct_array(), text_offsets)]


def _match_exemplars(signatures: DataFrame) -> DataFrame:
    """Return ``wording, template`` for each signature's top matching exemplar by ``standing``."""
    parts = signatures.select("wording", "standing", F.explode("parts").alias("part"))
    exemplars = materialize(
        parts.groupBy("part").agg(F.min("standing").wording.alias("template"))
    )
    candidates = skew_aware_join(parts.drop("standing"), exemplars, "part").filter(
        "template <> wording"
    )
    candidates = materialize(candidates.select("wording", "template").distinct())
    exemplar_tokens = signatures.selectExpr(
        "wording AS template", "struct(standing, tokens, n_free) AS other"
    )
    candidate_tokens = candidates.join(
        signatures.select("wording", "tokens", "n_free"), "wording"
    )
    mismatches = F.zip_with("tokens", "other.tokens", lambda left, right: left != right)
    is_match = F.size(F.array_remove(mismatches, False)) <= F.least(
        "n_free", "other.n_free"
    )
    matches = skew_aware_join(
        candidate_tokens, exemplar_tokens, "template", like=candidates
    ).filter(is_match)
    return matches.groupBy("wording").agg(
        F.min("other.standing").wording.alias("template")
    )


def _assign_line_templates(docs: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Return ``text_key, doc_id, n_copies, line, n_tokens, template`` for lines that may recur.

    A line counts towards both the template it matches and its own signature, which may be the
    exemplar of another template.
    """
    shared_keys = docs.sparkSession.sparkContext.broadcast(
        _build_shared_key_filter(docs, tree)
    )
    texts = docs.select(text_key().alias("text_key"), "doc_id", "text")
    parsed = with_computed_columns(
        texts, lambda batch: _parse(batch, tree, shared_keys.value), _LINES_SCHEMA
    )
    parsed = materialize(parsed.select("text_key", "doc_id", F.inline("lines")))
    shared_keys.destroy()
    per_text = parsed.groupBy("text_key", "line", "n_tokens", "wording")
    min_doc_id = F.min("doc_id").alias("doc_id")
    n_copies = F.count("*").alias("n_copies")
    lines = materialize(per_text.agg(min_doc_id, n_copies))

    rank_expr = "struct(-count(*), min(doc_id) IS NULL, min(doc_id), min(line), wording) AS standing"
    tokenized = parsed.filter("size(parts) > 0").select(
        "wording", "n_free", "parts", "tokens"
    )
    signatures = tokenized.distinct().join(
        lines.groupBy("wording").agg(F.expr(rank_expr)), "wording"
    )
    joined = skew_aware_join(
        lines, materialize(_match_exemplars(materialize(signatures))), "wording", "left"
    )
    templates = F.explode(F.array_compact(F.array("template", "wording")))
    return joined.withColumn("template", templates).drop("wording")


def _with_owner_key(lines: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the ``holder`` key that lines are counted by: their text or its near-duplicate group."""
    if groups is None:
        return lines.withColumns(
            {"holder": F.xxhash64("text_key"), "is_copy": F.lit(False)}
        )
    components = groups.select("doc_id", "component_id").dropna().distinct()
    owner_key = F.expr("nvl2(component_id, xxhash64(component_id), xxhash64(text_key))")
    is_copy = F.expr("doc_id IS DISTINCT FROM component_id")
    joined = skew_aware_join(lines, components, "doc_id", "left")
    return joined.withColumns({"holder": owner_key, "is_copy": is_copy})


def _find_recurring_lines(
    lines: DataFrame, tree: TemplateConfig, spare_first: bool
) -> DataFrame:
    """Filter ``lines`` to recurring templates, adding ``n_holders`` and ``is_spared``."""
    weight = F.max("n_copies") if tree.count_copies else F.lit(1)
    sort_key = F.struct("is_copy", F.isnull("doc_id"), "doc_id")
    per_owner = materialize(
        lines.groupBy("template", "n_tokens", "holder").agg(
            weight.alias("weight"), F.min(sort_key).alias("seniority")
        )
    )
    count_aggs = F.count("*").alias("n_holders"), F.sum("weight").alias("n_docs")
    min_sort_key = F.min("seniority").alias("first")
    templates = per_owner.groupBy("template", "n_tokens").agg(*count_aggs, min_sort_key)
    recurring = materialize(
        templates.filter(tree.recurs(F.col("n_docs"))).drop("n_tokens")
    )
    is_spared = F.expr(
        f"({spare_first} OR n_holders < {tree.min_docs}) AND seniority = first"
    )
    flagged = skew_aware_join(per_owner, recurring, "template").withColumn(
        "is_spared", is_spared
    )
    join_keys = ["template", "holder"]
    return skew_aware_join(
        lines, flagged.select(*join_keys, "n_holders", "is_spared"), join_keys
    )


def _find_superseded_texts(
    lines: DataFrame, recurring: DataFrame, tree: TemplateConfig
) -> DataFrame:
    """Return the ``text_key`` of texts still repeating an earlier one in a group that lost lines."""
    dropped = recurring.filter("NOT is_spared")
    remaining = lines.join(dropped, ["text_key", "line"], "left_anti")
    remaining = skew_aware_join(
        remaining,
        dropped.select("holder").distinct(),
        "holder",
        "left_semi",
        like=lines,
    )
    group_keys = ["holder", "template", "n_tokens"]
    aggs = F.count_distinct("text_key").alias("n"), F.min("doc_id").alias("first_doc")
    repeats = materialize(
        remaining.groupBy(group_keys).agg(*aggs).filter(tree.recurs(F.col("n")))
    )
    return (
        skew_aware_join(lines, repeats, group_keys)
        .filter("doc_id > first_doc")
        .select("text_key")
        .distinct()
    )


@frees_scratch
def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateConfig = TemplateConfig(),
    spare_first: bool = False,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``text_key, lines`` for each distinct text that contains a recurring template.

    Each element of ``lines`` has the ``line`` number, its ``template``, the text's smallest
    ``doc_id``, and ``is_spared``, which says whether the line is retained in that document.
    If ``groups`` is given, a ``superseded`` column is appended.
    """
    lines = materialize(_with_owner_key(_assign_line_templates(docs, tree), groups))
    recurring = materialize(_find_recurring_lines(lines, tree, spare_first))
    top_template = F.min(F.struct("is_spared", -F.col("n_holders"), "template")).alias(
        "by"
    )
    per_line = recurring.groupBy("text_key", "doc_id", "line").agg(top_template)
    line_struct = F.struct("line", "by.template", "doc_id", "by.is_spared")
    per_text = per_line.groupBy("text_key").agg(
        F.sort_array(F.collect_list(line_struct)).alias("lines")
    )
    if groups is None:
        return per_text
    superseded = _find_superseded_texts(lines, recurring, tree).withColumn(
        "superseded", F.lit(True)
    )
    return per_text.join(superseded, "text_key", "full")


def _mark_dropped_lines(
    docs: DataFrame, recurring: DataFrame, tree: TemplateConfig
) -> DataFrame:
    """Add the ``dropped_lines`` and their ``templates`` to every row."""

    def is_dropped(line: Column) -> Column:
        is_first = (
            line.doc_id.eqNullSafe(F.col("doc_id"))
            if tree.count_copies
            else F.lit(True)
        )
        return ~(line.is_spared & is_first)

    candidates = recurring.withColumnRenamed("lines", "dropped_lines")
    joined = bloom_filtered_join(docs, text_key(), candidates, "left")
    dropped = F.filter(F.coalesce("dropped_lines", F.array()), is_dropped)
    return joined.withColumns(
        {"dropped_lines": dropped["line"], "templates": dropped["template"]}
    )


def _text_without_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining)


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateConfig = TemplateConfig(),
    spare_first: bool = False,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from each row's ``text``.

    Adds ``dropped_lines`` (zero-based line numbers) and ``templates`` (each one's template id).
    Templates are counted over distinct texts, so exact duplicates count once and are treated
    identically regardless of id, and repeats within a text are not counted. Among equally frequent
    signatures, the one in the first document is the exemplar.

    With ``spare_first``, the text with the smallest ``doc_id`` retains its lines of a template, so
    no content is removed from the corpus entirely; null ids sort last, and all ties are retained.
    A template that recurs in fewer than ``tree.min_docs`` texts is treated as quoted content rather
    than boilerplate, so its first text always retains it.

    Blank lines are preserved, null and empty texts are unchanged, and a text may become empty.
    Empty input yields empty output. Existing columns with the same names are overwritten.

    With ``tree.count_copies``, every document counts, and the first is exempted by id, so its
    duplicates are not. A template that recurs only because of duplicates is always retained in that
    first document.

    ``groups`` is the output of ``group_near_duplicates`` for ``docs``. Each group then counts as one
    text, so near-duplicates retain their shared lines and can be removed as whole documents. If a
    group loses any line, its texts may no longer match as near-duplicates. Those that still repeat
    passages of an earlier text are flagged in an additional ``superseded`` column.
    """
    marked = _mark_dropped_lines(
        docs, find_recurring_lines(docs, tree, spare_first, groups), tree
    )
    if groups is not None:
        marked = marked.withColumn("superseded", F.col("superseded").isNotNull())
    cleaned = _text_without_lines(F.col("dropped_lines"))
    text = F.when(F.size("dropped_lines") == 0, F.col("text")).otherwise(cleaned)
    return marked.withColumn("text", text)


def list_templates(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``template, n_lines, pattern`` to preview what ``drop_recurring_lines`` would remove.

    The pattern has ``<*>`` wherever the lines of the template differ.
    """
    recurring = find_recurring_lines(docs, tree)
    marked = _mark_dropped_lines(docs["doc_id", "text"], recurring, tree).filter(
        F.size("dropped_lines") > 0
    )
    dropped = let(
        F.split("text", "\n"),
        lambda lines: F.transform("dropped_lines", lambda i: lines[i]),
    )
    tokens = F.regexp_extract_all("line", F.lit(r"\S+"), 0)
    token_or_wildcard = F.when(
        F.min("token") == F.max("token"), F.min("token")
    ).otherwise("<*>")
    per_position = (
        marked.select(
            F.inline(F.arrays_zip("templates", dropped)).alias("template", "line")
        )
        .select("template", F.posexplode(tokens).alias("place", "token"))
        .groupBy("template", "place")
        .agg(token_or_wildcard.alias("token"), F.count("*").alias("n_lines"))
    )
    pattern = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "token")))["token"], " "
    )
    return per_position.groupBy("template", "n_lines").agg(pattern.alias("pattern"))
