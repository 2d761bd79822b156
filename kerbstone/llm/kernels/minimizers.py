"""Split texts into spans by minimizer, so that identical windows always fall in spans with the same anchor.

A window's anchor is its minimizer: the minimum hash of the seeds (k-mers) it contains. It depends only
on the window's bytes. Consecutive windows usually share an anchor, and each such run forms a span.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from kerbstone.llm.kernels.ragged import Ragged, mix64, concat_ranges

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 15


class WindowSpans(NamedTuple):
    """Spans of ``windows`` consecutive windows in text ``row``, beginning at byte offset ``start``.

    ``recurs`` is true if the anchor's seed occurs more than once in the span, so the span may contain
    internal repeats. It can have false positives, but no false negatives.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_window_spans(texts: Ragged, window: int, seed: int) -> WindowSpans:
    """Return spans of at most ``window`` windows that cover every window of every text exactly once."""
    anchors, repeated_anchors = _find_anchors(texts.values, window, seed)
    is_span_start = np.ones(len(anchors), bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_span_start[1:])
    is_span_start[texts.bounds[:-1][texts.lengths >= window]] = True
    starts = np.flatnonzero(is_span_start)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(anchors))[1:], texts.bounds[rows + 1] - window + 1
    )

    num_spans = -(-np.maximum(ends - starts, 0) // window)
    rows = np.repeat(rows, num_spans)
    ends = np.repeat(ends, num_spans)
    starts = np.repeat(starts, num_spans) + window * concat_ranges(
        np.zeros_like(num_spans), num_spans
    )
    span_anchors = anchors[starts]
    counts = np.minimum(ends - starts, window)
    return WindowSpans(
        rows,
        starts - texts.bounds[rows],
        counts,
        span_anchors.view(np.int64),
        np.isin(span_anchors, repeated_anchors),
    )


def _find_anchors(
    data: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each byte offset, and the anchors whose seed is repeated nearby."""
    num_windows = max(len(data) - window + 1, 0)
    width = window - seed + 1
    anchors = np.empty(num_windows, np.uint64)
    repeated_anchors = [np.empty(0, np.uint64)]
    for start in range(0, num_windows, BLOCK_BYTES):
        # Overlap the blocks so that each span is fully contained in one of them.
        hashes = _seed_hashes(data[start : start + BLOCK_BYTES + 2 * window], seed)
        minima = _sliding_reduce(np.minimum, hashes, width)
        anchors[start : start + len(minima)] = minima
        # A seed is an anchor if and only if its hash equals the maximum anchor of the windows that contain it.
        anchor_hashes = np.sort(
            hashes[
                hashes == _sliding_reduce(np.maximum, np.pad(minima, width - 1), width)
            ]
        )
        repeated_anchors.append(
            anchor_hashes[1:][anchor_hashes[1:] == anchor_hashes[:-1]]
        )
    return anchors, np.unique(np.concatenate(repeated_anchors))


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    if seed < 8:
        return mix64(_sliding_reduce(_combine_hashes, data.astype(np.uint64), seed))
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return mix64(
        _sliding_reduce(_combine_hashes, words.astype(np.uint64), seed, covered=8)
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * MULTIPLIER
    combined ^= combined >> np.uint64(29)
    combined += right
    return combined


def _sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of size ``width`` by doubling. Each input already covers ``covered`` positions."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
