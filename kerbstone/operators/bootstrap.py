"""Bootstrap confidence intervals for group means, with a resampling cost independent of the row count.

Resampling n rows with replacement only determines how often each distinct value is drawn, which is a single
multinomial draw over the value counts. Values are hash-partitioned into blocks so that no task has to hold a
whole group. All tasks for a group draw the same per-block sample sizes from a shared seed, and each task then
samples from its own block's values. The result is an exact bootstrap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    percentile,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kerbstone.functions.numbers import finite_or_null
from kerbstone.operators.execution import (
    checkpoint_with_stats,
    register_module_by_value,
)

VALUES_PER_BLOCK = 5000
MAX_BLOCKS = 4096
MAX_DRAW_CELLS = 4_000_000

register_module_by_value(__name__)


def bootstrap_mean_intervals(
    counts: DataFrame,
    group_column: str,
    value_column: str,
    seed: int,
    num_resamples: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``rows``, the exact ``mean``, ``ci_low`` and ``ci_high`` for the finite values of each non-null group.

    The ``rows`` column of ``counts`` holds the number of observations per row. For a given seed, the
    interval does not depend on row order or partitioning.
    """
    observed = counts.select(
        group_column, finite_or_null(value_column).alias("value"), "rows"
    ).dropna()
    value_counts = checkpoint_with_stats(
        observed.groupBy(group_column, "value").agg(F.sum("rows").alias("rows"))
    ).frame
    num_blocks = min(1 + value_counts.count() // VALUES_PER_BLOCK, MAX_BLOCKS)
    # Each group uses its own random number stream.
    value_counts = value_counts.withColumns(
        {
            "stream": xxhash64(lit(seed), group_column),
            "block": pmod(F.hash("value"), num_blocks),
        }
    )

    layout = sort_array(
        collect_list(struct("block", "rows")).over(Window.partitionBy("stream"))
    )
    plans = (
        value_counts.groupBy("stream", "block")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("layout", layout)
    )

    def resample_block(values: pa.Table, plan: pa.Table) -> pa.Table:
        return _resample_block_sums(values, plan.to_pylist()[0], num_resamples)

    cogrouped = value_counts.groupBy("stream", "block").cogroup(
        checkpoint_with_stats(plans).frame.groupBy("stream", "block")
    )
    totals = cogrouped.applyInArrow(
        resample_block, "stream long, resample long, total double"
    )
    tail_probability = (1 - confidence) / 2
    # The exact percentile only aggregates one value per resample.
    bounds = (
        totals.groupBy("stream", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("stream")
        .agg(
            percentile("total", [tail_probability, 1 - tail_probability]).alias(
                "bounds"
            )
        )
    )
    group_stats = value_counts.groupBy(group_column, "stream").agg(
        F.sum("rows").alias("n"),
        expr("sum(value * rows) as total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return group_stats.join(bounds, "stream").select(
        group_column,
        expr("n as rows"),
        expr("total / n as mean"),
        expr("least(greatest(bounds[0] / n, low), high) as ci_low"),
        expr("least(greatest(bounds[1] / n, low), high) as ci_high"),
    )


def _resample_block_sums(
    value_counts: pa.Table, plan: dict, num_resamples: int
) -> pa.Table:
    """Return the sum of the values drawn from one block for each resample."""
    group_seed = plan["stream"] % 2**64
    block_sizes = np.array([entry["rows"] for entry in plan["layout"]])
    block_index = [entry["block"] for entry in plan["layout"]].index(plan["block"])
    group_rng = np.random.default_rng([MAX_BLOCKS, group_seed])
    sample_sizes = group_rng.multinomial(
        block_sizes.sum(), block_sizes / block_sizes.sum(), num_resamples
    )[:, block_index]

    value_counts = value_counts.sort_by("value")
    values = value_counts["value"].to_numpy()
    probabilities = value_counts["rows"].to_numpy() / block_sizes[block_index]
    block_rng = np.random.default_rng([plan["block"], group_seed])
    batches = np.array_split(
        sample_sizes,
        min(num_resamples, 1 + num_resamples * len(values) // MAX_DRAW_CELLS),
    )
    totals = np.concatenate(
        [block_rng.multinomial(batch, probabilities) @ values for batch in batches]
    )
    return pa.table(
        {
            "stream": [plan["stream"]] * num_resamples,
            "resample": np.arange(num_resamples),
            "total": totals,
        }
    )
