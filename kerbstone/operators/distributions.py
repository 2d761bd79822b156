"""Summary statistics for box plots, histograms and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
)

from kerbstone.functions.bins import EDGE_TOLERANCE, bin_number
from kerbstone.functions.columns import first_match
from kerbstone.functions.numbers import sum_if
from kerbstone.operators.execution import create_local_dataframe, checkpoint_with_stats
from kerbstone.operators.frequencies import count_rows
from kerbstone.operators.quantiles import (
    QUARTILES,
    ColumnStats,
    equal_frequency_edges,
    exact_quantiles,
    compute_column_stats,
    unpivot_finite_values,
)
from kerbstone.operators.reshape import map_positions_to_names

WHISKER_IQR_FACTOR = 1.5
MAX_HISTOGRAM_BINS = 50
GRID_POINTS = 200
# The density grid extends this many bandwidths beyond the data range.
GRID_MARGIN = 3
NEGLIGIBLE_DENSITY = 1e-12
KERNELS_PER_TASK = 4000


def box_plots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within 1.5 IQR of the box) and outliers.

    Intended for count columns: the table is scanned once to count distinct value combinations, and
    ``outside_values`` lists every distinct outlier.
    """
    frequencies = checkpoint_with_stats(count_rows(df, *columns)).frame
    quartiles = exact_quantiles(
        frequencies,
        compute_column_stats(frequencies, columns, "rows"),
        QUARTILES,
        "rows",
    )
    rows = [(name, *values) for name, values in quartiles.items()]
    quartiles_df = create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, q1 double, median_value double, q3 double",
    )
    counts = _count_values(frequencies, columns, "rows").join(
        broadcast(quartiles_df), "column_name"
    )

    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_FACTOR * (q3 - q1)
    is_high_outlier = value > q3 + WHISKER_IQR_FACTOR * (q3 - q1)
    outliers = sort_array(collect_list(when(is_low_outlier | is_high_outlier, value)))
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("n"),
        *[first(name).alias(name) for name in ("q1", "median_value", "q3")],
        F.min(least(q1, when(~is_low_outlier, value))).alias("lower_whisker"),
        F.max(greatest(q3, when(~is_high_outlier, value))).alias("upper_whisker"),
        sum_if(is_low_outlier, "rows").alias("rows_below"),
        sum_if(is_high_outlier, "rows").alias("rows_above"),
        array_join(transform(outliers, _format_number), ",").alias("outside_values"),
    )


def _count_values(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    counts = (
        unpivot_finite_values(df, columns, weight)
        .groupBy("position", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return map_positions_to_names(counts, columns)


def _format_number(number: Column) -> Column:
    as_long = number.try_cast("long")
    return when(as_long == number, as_long.cast("string")).otherwise(
        number.cast("string")
    )


def histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``rows`` and ``density`` for equal-width, left-closed bins, including empty bins."""
    column_stats = compute_column_stats(df, columns)
    edges, bin_exprs, areas = {}, {}, {}
    for name, (q1, _, q3) in exact_quantiles(df, column_stats, QUARTILES).items():
        stats = column_stats[name]
        num_bins = _freedman_diaconis_bins(stats, q3 - q1)
        # Add the padding after subtracting, since adding it to a very large value would lose it to rounding.
        padding = 0.5 if stats.low == stats.high else 0.0
        width = (stats.high - stats.low + 2 * padding) / num_bins
        edges[name] = [stats.low - padding + i * width for i in range(num_bins)] + [
            stats.high + padding
        ]
        bin_position = (col("value") - stats.low + (padding + EDGE_TOLERANCE)) / width
        bin_exprs[name], areas[name] = (
            least(floor(bin_position), lit(num_bins - 1)),
            stats.n * width,
        )
    area = first_match(
        (col("column_name") == name, area) for name, area in areas.items()
    )
    return _count_bins(df, edges, bin_exprs).withColumn(
        "density", try_divide("rows", area)
    )


def _freedman_diaconis_bins(stats: ColumnStats, iqr: float) -> int:
    if iqr == 0:
        return min(math.isqrt(stats.n), MAX_HISTOGRAM_BINS)
    width = 2 * iqr / stats.n ** (1 / 3)
    return math.ceil(min((stats.high - stats.low) / width, MAX_HISTOGRAM_BINS))


def equal_frequency_bins(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Count ``rows`` in right-closed bins between exact quantiles. Duplicate edges produce empty bins."""
    edges = equal_frequency_edges(df, columns, num_bins)
    bin_exprs = {
        name: bin_number(col("value"), column_edges[1:-1])
        for name, column_edges in edges.items()
    }
    return _count_bins(df, edges, bin_exprs)


def _count_bins(
    df: DataFrame, edges: Mapping[str, list[float]], bin_exprs: Mapping[str, Column]
) -> DataFrame:
    rows = [
        (name, i, *bounds)
        for name, column_edges in edges.items()
        for i, bounds in enumerate(pairwise(column_edges))
    ]
    schema = "column_name string, bin_no int, lower_edge double, upper_edge double"
    bin_no = first_match(
        (col("position") == position, expr)
        for position, expr in enumerate(bin_exprs.values())
    )
    binned = unpivot_finite_values(df, list(bin_exprs)).groupBy(
        "position", bin_no.cast("int").alias("bin_no")
    )
    counts = map_positions_to_names(binned.agg(count("*").alias("rows")), bin_exprs)
    bins = create_local_dataframe(df.sparkSession, rows, schema)
    return bins.join(counts, ["column_name", "bin_no"], "left").fillna(0, ["rows"])


def kernel_densities(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Estimate each column's ``density`` at each ``grid_value`` using a Gaussian kernel with Scott's bandwidth.

    ``weight`` names a column holding the number of observations per row. The kernel is evaluated once
    per distinct value and grid point. Columns with fewer than two distinct values are omitted.
    """
    counts = checkpoint_with_stats(_count_values(df, columns, weight))
    # Each row is exploded into 200 grid points, so even a small table is worth repartitioning.
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, counts.rows // KERNELS_PER_TASK
    )
    values = (
        counts.frame.repartition(num_partitions, "value")
        if counts.is_small and num_partitions > 1
        else counts.frame
    )
    # The broadcast tables here and in _density_grids have only one row per column.
    points = (
        values.join(broadcast(_density_grids(counts.frame)), "column_name")
        .withColumn("point_no", explode(sequence(lit(0), lit(GRID_POINTS - 1))))
        .withColumn("grid_value", F.expr("start + point_no * step"))
        .withColumn("z", F.expr("(grid_value - value) / bandwidth"))
    )
    kernel = F.expr("rows * exp(-0.5D * z * z) / (n * bandwidth)")
    density = F.sum(kernel) / math.sqrt(2 * math.pi)
    return points.groupBy("column_name", "point_no").agg(
        first("grid_value").alias("grid_value"),
        when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def _density_grids(counts: DataFrame) -> DataFrame:
    """Return ``n``, ``bandwidth`` and the grid's ``start`` and ``step`` for each non-constant column."""
    means = counts.groupBy("column_name").agg(
        F.expr("sum(rows * value) / sum(rows) as mean")
    )
    with_means = counts.join(broadcast(means), "column_name")
    stats = with_means.groupBy("column_name").agg(
        F.sum("rows").alias("n"),
        F.expr("sum(rows * pow(value - mean, 2)) as squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bandwidth = F.expr("sqrt(squares / (n - 1)) * pow(n, -0.2D)")
    start = col("low") - GRID_MARGIN * bandwidth
    end = col("high") + GRID_MARGIN * bandwidth
    return stats.where("low < high").select(
        "column_name",
        "n",
        bandwidth.alias("bandwidth"),
        start.alias("start"),
        ((end - start) / (GRID_POINTS - 1)).alias("step"),
    )
