"""Row numbering and ranking that avoid shuffling a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from kerbstone.operators.execution import Measured, checkpoint, checkpoint_with_stats
from kerbstone.operators.joins import skew_aware_join

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, name: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column ``name`` per ``within`` group, or globally if ``within`` is empty.

    Rows are range-partitioned and sorted, so a large group spans many partitions. A row's number is its
    position among the group's rows in its partition plus the group's row count in earlier partitions. Rows
    that tie on ``order_by`` share a partition in arbitrary order, so it should end with a unique tiebreaker.
    """
    sort_keys = [*within, *order_by]
    helper_cols = {
        "_range": spark_partition_id(),
        "_group": struct(*within) if within else lit(0),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitioning.
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(helper_cols)
    )
    partition_stats_df = sorted_df.groupBy("_range", "_group").agg(
        count("*").alias("rows"), F.min("_place").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - col("rows")
    offsets = checkpoint_with_stats(
        partition_stats_df.select(
            "_range", "_group", (preceding_rows - col("first") + 1).alias("_shift")
        )
    )
    joined_df = skew_aware_join(sorted_df, offsets, ["_range", "_group"], "inner")
    return joined_df.select(*df.columns, (col("_place") + col("_shift")).alias(name))


def with_row_number_adaptive(
    table: Measured, name: str, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add row numbers with a window function if the table fits in one task; otherwise use ``with_row_number``."""
    if not table.fits_one_task:
        return with_row_number(table.frame, name, order_by, within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return table.frame.withColumn(name, row_number.cast("long"))


def top_n_rows(df: DataFrame, n: int, name: str, ascending_by: SortOrder) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with a 1-based rank in the leading column ``name``."""
    sortable_row = struct(
        struct(*ascending_by).alias("order"), struct(*df.columns).alias("row")
    )
    ranked_df = (
        df.orderBy(*ascending_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("ranked"))
    )
    return ranked_df.select(posexplode("ranked")).select(
        (col("pos") + 1).alias(name), "col.row.*"
    )
