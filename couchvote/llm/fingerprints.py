"""Document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
digests of a text's *paragraphs*, defined as its non-blank lines with surrounding whitespace
trimmed. Each digest is inserted into three cells, each of which stores a count, a digest sum and a
checksum sum. Subtracting two tables cancels any number of shared paragraphs (Eppstein et al.,
2011). The difference is decoded by *peeling*: a digest is recovered from a pure cell (one with a
single digest) and removed from its other cells, which may become pure in turn. If decoding fails,
both texts are sketched again with more cells.

Each occurrence of a duplicate paragraph gets its own digest. Paragraph order is ignored.
"""

from base64 import b64encode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couchvote.functions.matrices import unnest
from couchvote.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    hash_spans,
    hash_integers,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from couchvote.llm.texts import with_computed_columns, whole_text

N_CELLS = 24

# Each table is split into equal-sized subtables, and a digest maps to one cell in each.
_N_SUBTABLES = 3
_GROWTH_FACTOR = 4
# Binary layout of a cell in a fingerprint, before base64 encoding.
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checksums", "<u4")])
_PARAGRAPHS_SCHEMA = "array<struct<line: int, digest: bigint>>"
_CHANGE_SCHEMA = (
    "struct<fingerprint: string, likeness: double, n_cells: bigint,"
    f" removed: {_PARAGRAPHS_SCHEMA}, added: {_PARAGRAPHS_SCHEMA}>"
)


class Digests(NamedTuple):
    """Paragraph digests (``values``) and the index of the text each belongs to (``owners``)."""

    owners: np.ndarray
    values: np.ndarray

    def among(self, texts: np.ndarray) -> "Digests":
        """Filter to the ascending text indices in ``texts`` and reindex those texts from 0."""
        is_selected = np.isin(self.owners, texts)
        return Digests(
            np.searchsorted(texts, self.owners[is_selected]), self.values[is_selected]
        )

    def keys(self) -> np.ndarray:
        """Return a hash of each digest combined with its text index."""
        return hash_integers(self.values, self.owners)

    def counts(self, n_texts: int) -> np.ndarray:
        """Return the number of digests per text."""
        return np.bincount(self.owners, minlength=n_texts)


def paragraph_digests(texts: pa.Array) -> tuple[Digests, np.ndarray]:
    """Return all paragraph digests in document order, with their zero-based line numbers."""
    text_indices, lines = unnest(pc.split_pattern(texts, "\n"))
    data, offsets = from_binary_array(pc.ascii_trim_whitespace(lines))
    non_blank = np.flatnonzero(np.diff(offsets))
    line_numbers = concat_ranges(0, np.bincount(text_indices))[non_blank]
    text_indices = text_indices[non_blank]
    hashes = hash_spans(data, offsets[non_blank], offsets[non_blank + 1])
    order = np.lexsort((hashes, text_indices))
    run_starts = np.flatnonzero(
        run_start_mask(hashes[order], sizes_to_offsets(np.bincount(text_indices)))
    )
    hashes[order] = hash_integers(
        hashes[order], concat_ranges(0, np.diff(run_starts, append=len(order)))
    )
    return Digests(text_indices, hashes), line_numbers.astype(np.int32)


def _checksums(values: np.ndarray) -> np.ndarray:
    return hash_integers(values, _N_SUBTABLES).astype(np.uint32)


class Sketches:
    """A batch of equal-sized IBLTs, one per text.

    Each ``_CELL_DTYPE`` field is stored as an array indexed by text, subtable and slot.
    """

    def __init__(self, counts: np.ndarray, digests: np.ndarray, checksums: np.ndarray):
        self._fields = counts, digests, checksums

    @classmethod
    def of(cls, digests: Digests, n_texts: int, n_cells: int) -> "Sketches":
        """Build tables of ``n_cells`` cells from the given digests."""
        shape = n_texts, _N_SUBTABLES, n_cells // _N_SUBTABLES
        sketches = cls(
            *(np.zeros(shape, _CELL_DTYPE[name]) for name in _CELL_DTYPE.names)
        )
        sketches._add(digests, np.ones(len(digests.values), np.int32))
        return sketches

    @classmethod
    def parse(cls, decoded: pa.Array, n_cells: int) -> "Sketches":
        """Deserialize tables from base64-decoded fingerprints."""
        cells, offsets = from_binary_array(decoded, np.uint8)
        if (np.diff(offsets) != n_cells * _CELL_DTYPE.itemsize).any():
            raise ValueError(f"a fingerprint does not have {n_cells} cells")
        cells = cells.view(_CELL_DTYPE).reshape(
            len(decoded), _N_SUBTABLES, n_cells // _N_SUBTABLES
        )
        return cls(*(cells[name] for name in _CELL_DTYPE.names))

    def fingerprints(self) -> pa.Array:
        """Serialize each table to a base64 string."""
        cells = np.rec.fromarrays(self._fields, dtype=_CELL_DTYPE)
        # Three equal subtables align with 3-byte base64 groups, so one call can encode all tables.
        encoded = np.frombuffer(b64encode(cells.tobytes()), np.uint8)
        length = 4 * _CELL_DTYPE.itemsize * cells.shape[2]
        return to_binary_array(encoded, np.arange(len(cells) + 1) * length).cast(
            pa.string()
        )

    def sizes(self) -> np.ndarray:
        """Return the number of digests in each table."""
        return self._fields[0][:, 0].sum(axis=1)

    def __sub__(self, other: "Sketches") -> "Sketches":
        return Sketches(*map(np.subtract, self._fields, other._fields))

    def _add(self, digests: Digests, signs: np.ndarray) -> None:
        terms = (1, digests.values, _checksums(digests.values))
        width = self._fields[0].shape[2]
        for subtable in range(_N_SUBTABLES):
            slots = (hash_integers(digests.values, subtable) % width).astype(np.int64)
            cell_indices = (digests.owners * _N_SUBTABLES + subtable) * width + slots
            for field, term in zip(self._fields, terms, strict=True):
                np.add.at(
                    field.reshape(-1, copy=False),
                    cell_indices,
                    signs.astype(field.dtype) * term,
                )

    def peel(self) -> tuple[np.ndarray, Digests, Digests]:
        """Decode a difference of tables by peeling, modifying it in place.

        Returns a mask of the fully decoded tables and, for those tables, the digests found only
        in the left operand and those found only in the right operand.
        """
        counts, sums, checksums = self._fields
        peeled = []
        # Each pass except the last permanently empties a cell, which bounds the number of passes.
        for _ in range(_N_SUBTABLES * counts.shape[2]):
            for subtable in range(_N_SUBTABLES):
                text_indices, slots = np.nonzero(np.abs(counts[:, subtable]) == 1)
                signs = counts[text_indices, subtable, slots]
                values = sums[text_indices, subtable, slots] * signs.astype(np.uint64)
                expected = _checksums(values) * signs.astype(np.uint32)
                is_pure = checksums[text_indices, subtable, slots] == expected
                peeled.append((text_indices[is_pure], values[is_pure], signs[is_pure]))
                self._add(Digests(*peeled[-1][:2]), -signs[is_pure])
            if not any(
                len(text_indices) for text_indices, *_ in peeled[-_N_SUBTABLES:]
            ):
                break
        is_empty = ~np.any([field.any(axis=(1, 2)) for field in self._fields], axis=0)
        text_indices, values, signs = map(np.concatenate, zip(*peeled, strict=True))
        side_masks = (is_empty[text_indices] & (signs == sign) for sign in (1, -1))
        return is_empty, *(
            Digests(text_indices[mask], values[mask]) for mask in side_masks
        )


def _jaccard_similarity(n_total: np.ndarray, n_different: np.ndarray) -> np.ndarray:
    """Compute Jaccard similarity from the sum of both set sizes and the symmetric difference size."""
    return 1 - 2 * n_different / np.maximum(n_total + n_different, 1)


def _reconcile(
    old: Digests, new: Digests, difference: Sketches, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of digests found in only one version, and the cell count each text needed."""
    required_cells = np.full(len(difference.sizes()), n_cells)
    pending, diff_keys = np.arange(len(required_cells)), []
    while True:
        is_decoded, *sides = difference.peel()
        diff_keys += [
            Digests(pending[side.owners], side.values).keys() for side in sides
        ]
        if not len(pending := pending[~is_decoded]):
            return np.concatenate(diff_keys), required_cells
        required_cells[pending] = n_cells = n_cells * _GROWTH_FACTOR
        old_sketches, new_sketches = (
            Sketches.of(side.among(pending), len(pending), n_cells)
            for side in (old, new)
        )
        difference = old_sketches - new_sketches


def _select_paragraphs(
    digests: Digests, line_numbers: np.ndarray, keys: np.ndarray, n_texts: int
) -> pa.Array:
    """Return each text's paragraphs whose digest keys are in ``keys``, as ``_PARAGRAPHS_SCHEMA``."""
    is_selected = np.isin(digests.keys(), keys)
    fields = line_numbers[is_selected], digests.values[is_selected].view(np.int64)
    offsets = np.searchsorted(digests.owners[is_selected], np.arange(n_texts + 1))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["line", "digest"]), offsets
    )


def _validate_n_cells(n_cells: int) -> None:
    if n_cells < 1 or n_cells % _N_SUBTABLES:
        raise ValueError(
            f"n_cells must be a positive multiple of {_N_SUBTABLES}, not {n_cells}"
        )


def compare_versions(
    docs: DataFrame, *version_cols: str, n_cells: int = N_CELLS
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text`` and diff the text against each of ``version_cols``.

    Each version column gets a ``<version>_change`` struct with its ``fingerprint``, the paragraphs
    ``removed`` from the text and ``added`` in the version, the ``n_cells`` needed to decode them,
    and ``likeness``, the Jaccard similarity of the paragraphs from 0 to 1. For duplicate
    paragraphs, the later occurrences are reported as removed or added.

    Null texts are treated as empty, and two texts with no paragraphs have a similarity of 1.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    same names as the added columns are overwritten. Fingerprint length does not depend on the
    text. No shuffle is required.
    """
    _validate_n_cells(n_cells)

    def compare_batch(texts: pa.Array, *versions: pa.Array) -> list[pa.Array]:
        n_texts, (old, old_lines) = len(texts), paragraph_digests(texts)
        old_sketches = Sketches.of(old, n_texts, n_cells)
        columns = [old_sketches.fingerprints()]
        for new, new_lines in map(paragraph_digests, versions):
            new_sketches = Sketches.of(new, n_texts, n_cells)
            diff_keys, required_cells = _reconcile(
                old, new, old_sketches - new_sketches, n_cells
            )
            removed = _select_paragraphs(old, old_lines, diff_keys, n_texts)
            added = _select_paragraphs(new, new_lines, diff_keys, n_texts)
            n_different = np.diff(removed.offsets) + np.diff(added.offsets)
            change = {
                "fingerprint": new_sketches.fingerprints(),
                "likeness": _jaccard_similarity(
                    old_sketches.sizes() + new_sketches.sizes(), n_different
                ),
                "n_cells": required_cells,
                "removed": removed,
                "added": added,
            }
            columns.append(pa.record_batch(change).to_struct_array())
        return columns

    schema_fields = [
        "fingerprint string",
        *(f"`{name}_change` {_CHANGE_SCHEMA}" for name in version_cols),
    ]
    return with_computed_columns(
        docs,
        compare_batch,
        ", ".join(schema_fields),
        [*map(whole_text, ["text", *version_cols])],
    )


def fingerprint(docs: DataFrame, n_cells: int = N_CELLS) -> DataFrame:
    """Add only the ``fingerprint`` column from ``compare_versions``, to store for later comparison."""
    return compare_versions(docs, n_cells=n_cells)


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, n_cells: int = N_CELLS
) -> DataFrame:
    """Add ``likeness`` and the sorted ``removed`` and ``added`` digests, using only fingerprints.

    ``old_col`` and ``new_col`` must contain fingerprints with ``n_cells`` cells; null is treated
    as an empty text. All three outputs are null when the difference is too large to decode, which
    typically starts at about ``n_cells / 2`` differing paragraphs. Use ``compare_versions`` for
    those rows. Otherwise, rows and columns are handled as in ``compare_versions``.
    """
    _validate_n_cells(n_cells)

    def compare_batch(*decoded: pa.Array) -> list[pa.Array]:
        n_rows = len(decoded[0])
        old_sketches, new_sketches = (
            Sketches.parse(column, n_cells) for column in decoded
        )
        is_decoded, *sides = (old_sketches - new_sketches).peel()
        n_different = sum(side.counts(n_rows) for side in sides)
        columns = [
            pa.array(
                _jaccard_similarity(
                    old_sketches.sizes() + new_sketches.sizes(), n_different
                )
            )
        ]
        for side in sides:
            values = side.values.view(np.int64)
            sorted_values = values[np.lexsort((values, side.owners))]
            columns.append(
                to_list_array(sorted_values, sizes_to_offsets(side.counts(n_rows)))
            )
        return [
            column.take(pa.array(np.arange(n_rows), mask=~is_decoded))
            for column in columns
        ]

    empty_sketch = F.lit(bytes(n_cells * _CELL_DTYPE.itemsize))
    inputs = [F.coalesce(F.unbase64(name), empty_sketch) for name in (old_col, new_col)]
    schema = "likeness double, removed array<bigint>, added array<bigint>"
    return with_computed_columns(df, compare_batch, schema, inputs)
