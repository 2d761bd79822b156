"""Binning and scaling with pre-fitted boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, when

from kerbstone.functions.columns import complex_literal, first_match
from kerbstone.functions.numbers import is_finite

# Computed edges have rounding error, so values within this tolerance are treated as equal to the edge.
EDGE_TOLERANCE = 1e-9


def bin_number(value: Column, inner_edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of a finite ``value``. Edges must be ascending; bins are right-closed."""
    cases = [(value <= edge, index) for index, edge in enumerate(inner_edges)]
    return when(is_finite(value), first_match(cases, len(inner_edges)))


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the right-closed, equal-width bin from 1 to ``num_bins``. A zero-width range maps to the middle bin."""
    if low == high:
        return when(value.isNotNull(), (num_bins + 1) // 2)
    edges = [
        low + (high - low) * step / num_bins + EDGE_TOLERANCE
        for step in range(1, num_bins)
    ]
    return bin_number(value, edges) + 1


def bin_label(bin_index: Column, labels: Sequence[str]) -> Column:
    return element_at(complex_literal(labels, "array<string>"), bin_index)


def min_max_scale(value: Column, low: float, high: float) -> Column:
    """Scale ``value`` from [low, high] to [0, 1]. A zero-width range maps to 0."""
    return (value - float(low)) / (float(high - low) or 1.0)
