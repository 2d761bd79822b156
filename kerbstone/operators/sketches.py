"""Single-pass, fixed-memory approximations for tables where exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from kerbstone.functions.columns import complex_literal
from kerbstone.functions.numbers import finite_or_null
from kerbstone.operators.missing import nan_to_null
from kerbstone.operators.reshape import aggregate_columns

# Cap the task count, since each task produces one sketch per column for the final merge.
MAX_SKETCH_TASKS = 8192
# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500
# With this many counters, the count error is at most 0.022% of all rows.
MAX_TRACKED_VALUES = 10_000


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``filled``) and HyperLogLog ``distinct_estimate``. NaN counts as null."""
    # Hash the values first, because the sketch does not support doubles and ignores empty strings.
    hashes = nan_to_null(df).select(
        *[when(isnotnull(name), xxhash64(name)).alias(name) for name in df.columns]
    )
    sketches = {name: hll_sketch_agg(name, HLL_PRECISION) for name in df.columns}
    aggregates = {
        name: [count(name), hll_sketch_estimate(sketch)]
        for name, sketch in sketches.items()
    }
    estimates = aggregate_columns(
        hashes.coalesce(MAX_SKETCH_TASKS), aggregates, "filled", "distinct_estimate"
    )
    return estimates.withColumn(
        "distinct_estimate", least("filled", "distinct_estimate")
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` of each percentile (``percent_point``) over the ``n`` finite values of each column."""
    fractions = complex_literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    finite_df = df.select(
        *[finite_or_null(name).alias(name) for name in columns]
    ).coalesce(MAX_SKETCH_TASKS)
    sketches = {
        name: [count(name), percentile_approx(name, fractions, QUANTILE_ACCURACY)]
        for name in columns
    }
    estimates = aggregate_columns(finite_df, sketches, "n", "estimates")
    percentile = get(complex_literal(percentiles, "array<int>"), "pos")
    return estimates.select("column_name", "n", posexplode("estimates")).select(
        "column_name",
        percentile.alias("percent_point"),
        "n",
        col("col").alias("estimate"),
    )


def estimate_frequent(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values whose ``rows_estimate`` exceeds ``min_support`` times the non-null count (``total_rows``)."""
    values = df.select(col(column).alias("value")).dropna().coalesce(MAX_SKETCH_TASKS)
    top_k = values.agg(
        expr(
            f"approx_top_k(value, {MAX_TRACKED_VALUES}, {MAX_TRACKED_VALUES}) as frequent"
        ),
        count("*").alias("total_rows"),
    )
    candidates = top_k.select(inline("frequent"), "total_rows").toDF(
        column, "rows_estimate", "total_rows"
    )
    return candidates.where(col("rows_estimate") > col("total_rows") * min_support)
