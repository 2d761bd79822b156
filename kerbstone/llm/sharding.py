"""Sharding along a Hilbert curve, so that a filter on any metadata dimension can skip most shards."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from kerbstone.llm.corpus import with_result_columns
from kerbstone.llm.kernels.hilbert import hilbert_index
from kerbstone.llm.kernels.ragged import lengths_to_offsets
from kerbstone.operators.execution import (
    run_concurrently,
    checkpoint_with_stats,
    checkpoint_to_parquet,
)
from kerbstone.operators.joins import skew_aware_join
from kerbstone.operators.scratch import Scratch


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight_col: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the contiguous, zero-based position within the shard).

    Each dimension is binned into at most ``2 ** bits`` cells using exact quantiles over all rows, nulls
    first. Rows are sorted by their cell's Hilbert index, then by ``ties``, and split into contiguous ranges.
    Without ``weight_col``, row counts differ by at most one. With it, each shard's weight is within one row's
    weight of the mean; weights that are null or below 1 count as 1. Shard boundaries may fall inside a cell,
    so a hot key can span many shards and tasks. Duplicate rows get distinct slots, and some shards are empty
    if there are too few rows.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "Sharding needs at least one shard, and a curve index of 1 to 63 bits"
        )
    spark = df.sparkSession
    weights = greatest(col(weight_col) if weight_col else lit(1), lit(1)).cast("long")
    with Scratch(spark) as scratch:
        rows = scratch.table(
            df.select(struct("*").alias("row"), weights.alias("weight"))
        )
        dimension_cols = [col("row")[name] for name in dimensions]
        axes = run_concurrently(
            spark,
            *[partial(_fit_axis, rows, column, 1 << bits) for column in dimension_cols],
        )
        rows = rows.withColumn("curve_index", _curve_index(axes, dimension_cols, bits))
        ranked_df, total_weight = _with_cumulative_weight(
            rows, ["curve_index", *[col("row")[name] for name in ties]]
        )

    midpoint = col("weight_before") + shiftright("weight", 1)
    ranked_df = ranked_df.withColumn(
        "shard", _bucket_index(midpoint, total_weight, shards)
    )
    shard_offsets = checkpoint_with_stats(
        ranked_df.groupBy("shard").agg(F.min("rows_before").alias("first"))
    )
    result_cols = {
        "curve_index": "curve_index",
        "shard": "shard",
        "slot": col("rows_before") - col("first"),
    }
    return with_result_columns(
        skew_aware_join(ranked_df, shard_offsets, ["shard"]), result_cols
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and per-dimension min/max structs (``least`` and ``greatest``)."""
    mins, maxes = (
        struct(*[agg_func(name).alias(name) for name in dimensions])
        for agg_func in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        count("*").alias("rows"), mins.alias("least"), maxes.alias("greatest")
    )


def prune_shards(bounds: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Filter the output of ``shard_bounds`` to shards that overlap the inclusive range of every given dimension."""
    mins, maxes = col("least"), col("greatest")
    overlaps = [
        (maxes[name] >= low) & (mins[name] <= high)
        for name, (low, high) in ranges.items()
    ]
    return bounds.where(reduce(operator.and_, overlaps, lit(True)))


def _fit_axis(rows: DataFrame, value: Column, cells: int) -> pa.Table:
    """Return the minimum value of each non-empty cell, binning values by their cumulative weight midpoint."""
    weights = rows.groupBy(value.alias("value")).agg(F.sum("weight").alias("weight"))
    ranked_df, total_weight = _with_cumulative_weight(weights, ["value"])
    cell = _bucket_index(
        col("weight_before") + shiftright("weight", 1), total_weight, cells
    ).alias("cell")
    return (
        ranked_df.where(isnotnull("value"))
        .groupBy(cell)
        .agg(F.min("value").alias("least"))
        .toArrow()
        .sort_by("cell")
    )


def _curve_index(
    axes: Sequence[pa.Table], dimension_cols: Sequence[Column], bits: int
) -> Column:
    @arrow_udf("long")
    def compute_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [_assign_cells(axis, column) for axis, column in zip(axes, columns)],
                bits,
            )
        )

    return compute_index(*dimension_cols)


def _assign_cells(axis: pa.Table, values: pa.Array) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    indices = np.searchsorted(
        axis["least"].to_numpy(),
        values.drop_null().to_numpy(zero_copy_only=False),
        "right",
    )
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = axis["cell"].to_numpy()[
        indices - 1
    ]
    return cells


def _bucket_index(position: Column, total: int, num_buckets: int) -> Column:
    return call_function(
        "div", position.cast("decimal(20,0)") * num_buckets, lit(max(total, 1))
    ).cast("int")


def _with_cumulative_weight(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add the prefix sums ``rows_before`` and ``weight_before`` over ``order_by``, and also return the total weight.

    Each task sums one sorted range partition; only the totals, one row per partition, go to a single task.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", spark_partition_id())
    )
    zero = lit(0).cast("long")
    local_sums = checkpoint_to_parquet(
        sorted_df.mapInArrow(
            _add_running_totals,
            sorted_df.withColumns({"rows_before": zero, "weight_before": zero}).schema,
        )
    )
    partition_totals = local_sums.groupBy("range").agg(
        count("*").alias("rows"), F.sum("weight").alias("total")
    )
    offset_cols = {
        f"earlier_{name}": F.sum(name).over(Window.orderBy("range")) - col(name)
        for name in ("rows", "total")
    }
    partition_offsets = checkpoint_with_stats(partition_totals.withColumns(offset_cols))
    global_sums = skew_aware_join(local_sums, partition_offsets, ["range"]).select(
        *df.columns,
        (col("rows_before") + col("earlier_rows")).alias("rows_before"),
        (col("weight_before") + col("earlier_total")).alias("weight_before"),
    )
    return global_sums, partition_offsets.frame.agg(F.sum("total")).first()[0] or 0


def _add_running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_offset = weight_offset = 0
    for batch in batches:
        prefix_sums = weight_offset + lengths_to_offsets(batch["weight"].to_numpy())
        indexed_batch = batch.append_column(
            "rows_before", pa.array(row_offset + np.arange(len(batch)))
        )
        yield indexed_batch.append_column("weight_before", pa.array(prefix_sums[:-1]))
        row_offset = row_offset + len(batch)
        weight_offset = prefix_sums[-1]
