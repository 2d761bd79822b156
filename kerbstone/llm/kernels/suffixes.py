"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008), exact up to a given depth."""

import numpy as np


class SuffixArray:
    """The suffixes of ``data`` that begin at ``starts``, sorted by their first ``depth`` bytes.

    Built by prefix doubling. The ranks at each level are kept for longest common prefix (LCP) queries.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self._depth = depth
        self._levels = [(1, data)]
        while (length := self._levels[-1][0]) < depth:
            step = min(length, depth - length)
            self._levels.append((length + step, _rank_pairs(self._levels[-1][1], step)))
        self.order = _sort_with_indices(self._levels[-1][1][starts].astype(np.uint64))[
            1
        ]
        self._suffixes = starts[self.order]

    def longest_previous_factors(self) -> np.ndarray:
        """Return, for each start position, the length of its longest match at an earlier start position.

        The best match is the nearest suffix on either side in sorted order that starts earlier in the data.
        """
        return self._longest_factors(self.order)

    def longest_next_factors(self) -> np.ndarray:
        """Return, for each start position, the length of its longest match at a later start position."""
        return self._longest_factors(-self.order)

    def _longest_factors(self, positions: np.ndarray) -> np.ndarray:
        count = len(positions)
        max_lcp = np.zeros(count, np.int32)
        for nearest in (
            previous_smaller(positions),
            count - 1 - previous_smaller(positions[::-1])[::-1],
        ):
            valid_idx = np.flatnonzero((nearest >= 0) & (nearest < count))
            lcp = self._common_prefixes(
                self._suffixes[valid_idx], self._suffixes[nearest[valid_idx]]
            )
            max_lcp[valid_idx] = np.maximum(max_lcp[valid_idx], lcp)
        max_lcp_by_start = np.empty_like(max_lcp)
        max_lcp_by_start[self.order] = max_lcp
        return max_lcp_by_start

    def _common_prefixes(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        final_ranks = self._levels[-1][1]
        lengths = np.full(len(left_starts), self._depth, np.int32)
        mismatch_idx = np.flatnonzero(
            final_ranks[left_starts] != final_ranks[right_starts]
        )
        origin = left_starts[mismatch_idx]
        left = left_starts[mismatch_idx]
        right = right_starts[mismatch_idx]
        for length, ranks in self._levels[-2::-1]:
            is_match = ranks.take(left, mode="clip") == ranks.take(right, mode="clip")
            step = (is_match & (left - origin < self._depth - length)) * length
            left, right = left + step, right + step
        lengths[mismatch_idx] = left - origin
        return lengths


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if there is none.

    This is usually the adjacent element. Otherwise, binary lifting over a sparse table of range minima
    skips blocks that contain no smaller value.
    """
    nearest = np.arange(len(values)) - 1
    unresolved_idx = np.flatnonzero(values[1:] <= values[:-1]) + 1
    minima = [np.append(values.min(initial=0) - 1, values).astype(np.int32)]
    while (width := 1 << len(minima) - 1) * 2 < len(values):
        prev_level = minima[-1]
        minima.append(
            np.append(
                prev_level[:width], np.minimum(prev_level[width:], prev_level[:-width])
            )
        )
    targets = minima[0][unresolved_idx + 1]
    positions = unresolved_idx.copy()
    for level in reversed(range(len(minima))):
        positions -= (minima[level][positions] >= targets) << level
    nearest[unresolved_idx] = positions - 1
    return nearest


def _rank_pairs(ranks: np.ndarray, step: int) -> np.ndarray:
    """Return sort keys for ``(ranks[i], ranks[i + step])``: packed pairs if they fit in 32 bits, else dense ranks."""
    bits = int(ranks.max(initial=0)).bit_length()
    pairs = ranks[:-step].astype(np.uint64) << np.uint64(bits) | ranks[step:]
    if 2 * bits <= 32:
        return pairs.astype(np.uint32)
    sorted_pairs, order = _sort_with_indices(pairs)
    dense_ranks = np.zeros(len(pairs), np.uint32)
    dense_ranks[order[1:]] = np.cumsum(
        sorted_pairs[1:] != sorted_pairs[:-1], dtype=np.uint32
    )
    return dense_ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing each key and index into one integer and sorting those is much faster than ``argsort``.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    return packed >> np.uint64(bits), (packed & np.uint64((1 << bits) - 1)).view(
        np.int64
    )
