"""Build sets of 64-bit word shingle hashes and compare blocks of them by Jaccard similarity."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbstone.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

PANEL_COLUMNS = 2048


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = _word_hashes(texts)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.of_lengths(
        hashes.view(np.int64)[concat_ranges(starts, counts)], counts
    )

    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def _word_hashes(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_array = pc.dictionary_encode(word_lists.flatten().cast(pa.large_binary()))
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_word = pc.binary_length(dict_array.dictionary).to_numpy() > 0
    codes = dict_array.indices.to_numpy()
    return Ragged(
        hashes[codes], lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ).where(is_word[codes])


def find_similar_pairs(
    left: Ragged, right: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` row indices of pairs with Jaccard similarity of at least ``threshold``.

    For a self-join (``left is right``), each pair is returned once.

    The product of the two incidence matrices is accumulated over panels of their shared columns.
    Before each panel, candidate pairs that can no longer reach the overlap required for their set sizes are pruned.
    """
    size_sums = left.lengths[:, None] + right.lengths
    overlap_needed = -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    is_candidate = np.ones(overlap_needed.shape, bool)
    columns, counts = np.unique(left.values, return_counts=True)
    if left is right:
        is_candidate = np.triu(is_candidate, 1)
        columns = columns[counts > 1]
    else:
        columns = columns[_find_sorted_indices(np.sort(right.values), columns) >= 0]

    left_matrix = _IncidenceMatrix(left, columns)
    right_matrix = _IncidenceMatrix(right, columns)
    for start in range(0, len(columns), PANEL_COLUMNS):
        is_candidate &= overlap_needed <= np.minimum(
            left_matrix.remaining[:, None], right_matrix.remaining
        )
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        if not left_mask.any():
            break
        end = min(start + PANEL_COLUMNS, len(columns))
        overlaps = (
            left_matrix.panel(start, end)[left_mask]
            @ right_matrix.panel(start, end)[right_mask].T
        )
        overlap_needed[np.ix_(left_mask, right_mask)] -= overlaps.astype(np.int64)
    return np.nonzero(is_candidate & (overlap_needed <= 0))


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


class _IncidenceMatrix:
    """Sparse incidence matrix for a block of sets, restricted to the given columns and sorted by column."""

    def __init__(self, sets: Ragged, columns: np.ndarray):
        column_idx = _find_sorted_indices(columns, sets.values)
        entries = Ragged(column_idx, sets.bounds).where(column_idx >= 0)
        order = np.argsort(entries.values)
        self.remaining = entries.lengths
        self._rows = np.repeat(np.arange(len(self.remaining)), self.remaining)[order]
        self._columns = entries.values[order]

    def panel(self, start: int, end: int) -> np.ndarray:
        entries = slice(*np.searchsorted(self._columns, [start, end]))
        dense = np.zeros((len(self.remaining), end - start), np.float32)
        dense[self._rows[entries], self._columns[entries] - start] = 1
        self.remaining -= np.bincount(
            self._rows[entries], minlength=len(self.remaining)
        )
        return dense


def _find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)
