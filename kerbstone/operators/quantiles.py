"""Exact quantiles of numeric columns, computed without sorting.

Spark's ``percentile`` collects all distinct values of a column in one task. Here each scan instead
builds an equal-width histogram of an interval, and the bucket containing a target rank becomes the
next interval, until it has a single distinct value. Only bucket counts are shuffled. Small integers take one
scan and coordinates two or three, shared across all columns and quantiles.

Throughout this module, ``weight`` names a column holding the number of observations each row represents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, struct, when

from kerbstone.functions.columns import complex_literal, first_match
from kerbstone.functions.numbers import finite_or_null, is_finite
from kerbstone.operators.reshape import unpivot_by_position

NUM_BUCKETS = 8192
# Brackets are refined until at most this fraction of the values remains in unresolved intervals.
MAX_BRACKETED_FRACTION = 0.05
QUARTILES = tuple(Fraction(step, 4) for step in (1, 2, 3))


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot the finite values of ``columns`` into ``position`` and ``value``, with their weight in ``rows``."""
    unpivoted = unpivot_by_position(
        df, [col(name).cast("double") for name in columns], [weight] if weight else []
    )
    return unpivoted.where(is_finite("value")).withColumn(
        "rows", col(weight) if weight else lit(1)
    )


@dataclass(frozen=True)
class ColumnStats:
    """The count, minimum and maximum of a column's finite values."""

    n: int
    low: float
    high: float


@dataclass(frozen=True)
class Interval:
    """A value range containing the target ``ranks``, with ``rows`` values inside it and ``below`` smaller values."""

    column: str
    low: float
    high: float
    below: int
    rows: int
    ranks: list[int]


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, ColumnStats]:
    """Return the count, minimum and maximum of each column's finite values, omitting columns that have none."""
    stats_df = (
        unpivot_finite_values(df, columns, weight)
        .groupBy("position")
        .agg(F.sum("rows"), F.min("value"), F.max("value"))
    )
    return {
        columns[position]: ColumnStats(*stats)
        for position, *stats in sorted(stats_df.collect())
    }


def exact_quantiles(
    df: DataFrame,
    column_stats: Mapping[str, ColumnStats],
    fractions: Sequence[Fraction],
    weight: str | None = None,
    brackets: list[Interval] | None = None,
) -> dict[str, list[float]]:
    """Return quantiles for each column in ``column_stats``, interpolating linearly at rank p(n-1) for each fraction p.

    Ranks are exact fractions, so a quantile that falls on an observed value has no rounding error. The search
    resumes from ``brackets`` if earlier scans computed them for the same fractions.
    """
    target_ranks = {
        name: [fraction * (stats.n - 1) for fraction in fractions]
        for name, stats in column_stats.items()
    }
    resolved = _refine_intervals(
        df, brackets or _initial_intervals(column_stats, fractions), 0, weight
    )
    value_by_rank = {
        (interval.column, rank): interval.low
        for interval in resolved
        for rank in interval.ranks
    }

    def interpolate(name: str, rank: Fraction) -> float:
        lower = Fraction(value_by_rank[name, math.floor(rank)])
        upper = Fraction(value_by_rank[name, math.ceil(rank)])
        return float(lower + (upper - lower) * (rank % 1))

    return {
        name: [interpolate(name, rank) for rank in ranks]
        for name, ranks in target_ranks.items()
    }


def column_stats_agg(name: str) -> Column:
    """Build a per-group count, minimum and maximum aggregate to add to an existing scan; see ``merge_column_stats``."""
    value = finite_or_null(name)
    return struct(
        count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
    ).alias(name)


def merge_column_stats(
    group_stats: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    aggregates = [
        struct(F.sum(f"{name}.n"), F.min(f"{name}.low"), F.max(f"{name}.high"))
        for name in columns
    ]
    return {
        name: ColumnStats(*stats)
        for name, stats in zip(columns, group_stats.agg(*aggregates).first())
        if stats[0]
    }


def equal_frequency_edges(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    column_stats: Mapping[str, ColumnStats] | None = None,
    weight: str | None = None,
    brackets: list[Interval] | None = None,
) -> dict[str, list[float]]:
    """Return ``num_bins + 1`` bin edges, including the minimum and maximum, for each column with a finite value."""
    column_stats = (
        compute_column_stats(df, columns, weight)
        if column_stats is None
        else column_stats
    )
    inner_edges = exact_quantiles(
        df, column_stats, _inner_fractions(num_bins), weight, brackets
    )
    return {
        name: [stats.low, *inner_edges[name], stats.high]
        for name, stats in column_stats.items()
    }


def bracket_edges(
    df: DataFrame, column_stats: Mapping[str, ColumnStats], num_bins: int
) -> list[Interval]:
    """Find narrow intervals around the inner edges of ``equal_frequency_edges``. This usually takes one scan."""
    max_unresolved_rows = MAX_BRACKETED_FRACTION * sum(
        stats.n for stats in column_stats.values()
    )
    return _refine_intervals(
        df,
        _initial_intervals(column_stats, _inner_fractions(num_bins)),
        max_unresolved_rows,
        None,
    )


def coarsen_outside_brackets(name: str, brackets: Sequence[Interval]) -> Column:
    """Keep finite values inside the column's ``brackets`` and map each range outside them to one representative value.

    No value moves into or across a bracket, so the lower-cardinality column gives the same edges and bins.
    """
    value = col(name).cast("double")
    cases = []
    default = None
    for low, high in sorted(
        (bracket.low, bracket.high) for bracket in brackets if bracket.column == name
    ):
        cases += [(value < low, math.nextafter(low, -math.inf)), (value <= high, value)]
        default = math.nextafter(high, math.inf)
    return when(is_finite(value), first_match(cases, default)).cast("double")


def _inner_fractions(num_bins: int) -> list[Fraction]:
    return [Fraction(step, num_bins) for step in range(1, num_bins)]


def _initial_intervals(
    column_stats: Mapping[str, ColumnStats], fractions: Sequence[Fraction]
) -> list[Interval]:
    return [
        Interval(
            name,
            stats.low,
            stats.high,
            0,
            stats.n,
            _adjacent_ranks([p * (stats.n - 1) for p in fractions]),
        )
        for name, stats in column_stats.items()
    ]


def _adjacent_ranks(fractional_ranks: Sequence[Fraction]) -> list[int]:
    return sorted(
        {
            round_fn(rank)
            for rank in fractional_ranks
            for round_fn in (math.floor, math.ceil)
        }
    )


def _refine_intervals(
    df: DataFrame,
    intervals: list[Interval],
    max_unresolved_rows: float,
    weight: str | None,
) -> list[Interval]:
    """Refine intervals until those with multiple distinct values hold at most ``max_unresolved_rows`` values in total."""
    while True:
        unresolved = [
            interval for interval in intervals if interval.low < interval.high
        ]
        if sum(interval.rows for interval in unresolved) <= max_unresolved_rows:
            return intervals
        intervals = [
            interval for interval in intervals if interval.low == interval.high
        ] + _refine_intervals_once(df, unresolved, weight)


def _refine_intervals_once(
    df: DataFrame, intervals: Sequence[Interval], weight: str | None
) -> list[Interval]:
    """Replace each interval with the histogram buckets that contain its target ranks."""
    columns = list(dict.fromkeys(interval.column for interval in intervals))
    buckets = (
        unpivot_finite_values(df, columns, weight)
        .groupBy(_bucket_id(intervals, columns).alias("slot"))
        .agg(
            F.sum("rows").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("number", expr(f"int(slot div {NUM_BUCKETS + 1})"))
    )
    # A window partition has at most NUM_BUCKETS + 1 rows, and at most one row per rank is collected.
    cumulative_rows = F.sum("rows").over(Window.partitionBy("number").orderBy("slot"))
    offsets = complex_literal(
        [[rank - interval.below for rank in interval.ranks] for interval in intervals],
        "array<array<long>>",
    )
    buckets = buckets.withColumns(
        {"through": cumulative_rows, "offsets": get(offsets, "number")}
    )
    refined = []
    for bucket in buckets.where(
        "exists(offsets, x -> x >= through - rows and x < through)"
    ).collect():
        parent = intervals[bucket.number]
        rows_below = parent.below + bucket.through - bucket.rows
        ranks = [
            rank
            for rank in parent.ranks
            if rows_below <= rank < rows_below + bucket.rows
        ]
        refined.append(
            Interval(
                parent.column, bucket.low, bucket.high, rows_below, bucket.rows, ranks
            )
        )
    return refined


def _bucket_id(intervals: Sequence[Interval], columns: Sequence[str]) -> Column:
    """Map values to ascending bucket IDs, reserving NUM_BUCKETS + 1 per interval; null outside all intervals."""
    branches: dict[str, list[str]] = {name: [] for name in columns}
    for index, interval in enumerate(intervals):
        low, high = interval.low, interval.high
        # Halving prevents the width from overflowing even if the interval spans all doubles.
        scale = 1.0 if math.isfinite(high - low) else 0.5
        normalised = (
            f"(value * {scale}D - {low * scale!r}D) / {high * scale - low * scale!r}D"
        )
        branches[interval.column].append(
            f"when value >= {low!r}D and value <= {high!r}D then {index * (NUM_BUCKETS + 1)} + floor({normalised} * {NUM_BUCKETS})"
        )
    cases = [
        f"when position = {pos} then case {' '.join(clauses)} end"
        for pos, clauses in enumerate(branches.values())
    ]
    return expr(f"case {' '.join(cases)} end")
