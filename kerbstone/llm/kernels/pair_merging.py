"""Vectorized byte-pair encoding (BPE), with a cache to avoid merging the same pre-token repeatedly."""

import heapq
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from kerbstone.llm.kernels.pretokens import Pretokenizer
from kerbstone.llm.kernels.ragged import Ragged, lengths_to_offsets
from kerbstone.llm.vocabulary import NO_MERGE, Vocabulary

ID_TYPE = "<u4"
ID_MASK = 0xFFFFFFFF
# About 70 MB. The cache is reset when full, which affects performance but not results.
MAX_CACHED_PIECES = 500_000
# Vectorized merging is quadratic in pre-token length, so longer pre-tokens use a heap instead.
MAX_VECTORIZED_BYTES = 96


class BpeEncoder:
    def __init__(self, vocabulary: Vocabulary, max_cache_size: int = MAX_CACHED_PIECES):
        self._vocabulary = vocabulary
        self._cached_pieces = max_cache_size
        self._pretokenizer = Pretokenizer()
        self._pairs = pd.Index(vocabulary.pairs)
        self._merges = np.append(vocabulary.merges, NO_MERGE)
        self._merge_of = dict(
            zip(vocabulary.pairs.tolist(), vocabulary.merges.tolist())
        )
        self._empty_cache()

    def encode(self, texts: Ragged) -> Ragged:
        pretokens, text_bounds = self._pretokenizer.split(texts)
        dict_array = pc.dictionary_encode(pretokens.to_binary())
        ids = self._look_up(Ragged.of_binary(dict_array.dictionary)).take(
            dict_array.indices.to_numpy()
        )
        return Ragged(ids.values, ids.bounds[text_bounds])

    def offsets(self, ids: Ragged) -> Ragged:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(self._vocabulary.tokens.lengths[ids.values])
        return Ragged(
            (starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)).astype(
                ID_TYPE
            ),
            ids.bounds,
        )

    def _empty_cache(self) -> None:
        vocab_tokens = (
            _as_bytes(self._vocabulary.tokens) if self._vocabulary.whole_pieces else []
        )
        self._row_of = dict(zip(vocab_tokens, count()))
        self._cache = Ragged(
            np.arange(len(vocab_tokens), dtype=ID_TYPE),
            np.arange(len(vocab_tokens) + 1),
        )

    def _look_up(self, pretokens: Ragged) -> Ragged:
        if len(self._row_of) > self._cached_pieces:
            self._empty_cache()
        keys = _as_bytes(pretokens)
        rows = np.fromiter(map(self._row_of.get, keys, repeat(-1)), np.int64, len(keys))
        cache_misses = np.flatnonzero(rows < 0)
        if len(cache_misses):
            merged, (values, bounds) = (
                self._merge(pretokens.take(cache_misses)),
                self._cache,
            )
            rows[cache_misses] = np.arange(len(cache_misses)) + len(bounds) - 1
            self._row_of.update(zip(keys[cache_misses], rows[cache_misses].tolist()))
            self._cache = Ragged(
                np.append(values, merged.values),
                np.append(bounds, merged.bounds[1:] + bounds[-1]),
            )
        return self._cache.take(rows)

    def _merge(self, pretokens: Ragged) -> Ragged:
        """Apply BPE merges, batching pre-tokens of equal length into a matrix.

        After its highest-priority merge is applied, each row moves to the next narrower matrix.
        """
        lengths = pretokens.lengths
        byte_ids = self._vocabulary.byte_ids
        results = [
            (
                np.array([row]),
                np.array([self._merge_long(byte_ids[pretokens.row(row)].tolist())]),
            )
            for row in np.flatnonzero(lengths > MAX_VECTORIZED_BYTES)
        ]
        max_width = lengths.max(initial=1, where=lengths <= MAX_VECTORIZED_BYTES)
        rows, ids, merges = (
            np.empty(shape, np.int64)
            for shape in (0, (0, max_width), (0, max_width - 1))
        )
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            unmerged = byte_ids[
                pretokens.values[pretokens.bounds[new_rows, None] + np.arange(width)]
            ]
            rows, ids = np.append(rows, new_rows), np.vstack([ids, unmerged])
            merges = np.vstack(
                [merges, self._merges_of(unmerged[:, :-1], unmerged[:, 1:])]
            )
            done = merges.min(axis=1, initial=NO_MERGE) == NO_MERGE
            results.append((rows[done], ids[done]))
            if width > 1:
                rows, (ids, merges) = rows[~done], self._merge_best(
                    ids[~done], merges[~done]
                )

        values = np.concatenate([ids.ravel() for _, ids in results]).astype(ID_TYPE)
        counts = np.concatenate([np.full(len(ids), ids.shape[1]) for _, ids in results])
        return Ragged.of_lengths(values, counts).take(
            np.argsort(np.concatenate([rows for rows, _ in results]))
        )

    def _merge_best(
        self, ids: np.ndarray, merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_rows, width = merges.shape
        rows = np.arange(num_rows)
        best_cols = merges.argmin(axis=1)
        is_before_merge = np.arange(width) < best_cols[:, None]
        ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
        ids[rows, best_cols] = merges[rows, best_cols] & ID_MASK
        merges = np.where(is_before_merge[:, :-1], merges[:, :-1], merges[:, 1:])
        for cols in (best_cols - 1, best_cols):
            row_idx = np.flatnonzero((cols >= 0) & (cols < width - 1))
            merges[row_idx, cols[row_idx]] = self._merges_of(
                ids[row_idx, cols[row_idx]], ids[row_idx, cols[row_idx] + 1]
            )
        return ids, merges

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one long pre-token using a heap and a doubly linked list.

        The last node is a sentinel for both ends of the list. Ids removed by a merge are set to -1.
        """
        ids = [*ids, -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = [*range(1, len(ids)), 0]

        def get_merge(pos: int) -> int | None:
            return self._merge_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            (merge, pos)
            for pos in range(len(ids))
            if (merge := get_merge(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge(pos) != merge:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = merge & ID_MASK, -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (merge := get_merge(changed_pos)) is not None:
                    heapq.heappush(heap, (merge, changed_pos))
        return [token_id for token_id in ids if token_id >= 0]


def _as_bytes(rows: Ragged) -> np.ndarray:
    return rows.to_binary().to_numpy(zero_copy_only=False)
