"""Pairwise Pearson correlations, computed over the rows where both columns are finite.

MLlib's correlation matrix does not support pairwise deletion of missing values, and one SQL aggregate
per pair is far too slow for a wide table. Instead, each task computes partial moments for every pair
with a few matrix products, and Spark merges them.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, signum, when

from kerbstone.functions.columns import complex_literal
from kerbstone.operators.execution import (
    create_local_dataframe,
    register_module_by_value,
)

NEGLIGIBLE_CORRELATION = 1e-9
# Cap the task count, because each task emits one row per column pair for the merge.
MAX_TASKS = 65_536
# A centered sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-6

_PARTIAL_MOMENTS_SCHEMA = "a long, b long, n double, mean_a double, mean_b double, aa double, bb double, ab double"

register_module_by_value(__name__)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` for each pair of column names with ``column_a <= column_b``.

    The correlation is null if either column is constant over the pair's rows.
    """
    names = sorted(columns)
    partials = (
        df.select(*names)
        .coalesce(MAX_TASKS)
        .mapInArrow(_task_moments, _PARTIAL_MOMENTS_SCHEMA)
    )
    # Measure offsets from the smallest task mean, so they are exactly zero for a constant column.
    pair_window = Window.partitionBy("a", "b")
    offsets = {
        f"d{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    merged = (
        partials.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            *[
                expr(
                    f"sum({p}{q}) + sum(n * d{p} * d{q}) - sum(n * d{p}) * sum(n * d{q}) / sum(n) as {p}{q}"
                )
                for p, q in ("aa", "bb", "ab")
            ],
        )
    )
    pair_indices = np.column_stack(np.triu_indices(len(names))).tolist()
    pairs = create_local_dataframe(df.sparkSession, pair_indices, "a long, b long")
    names_array = complex_literal(names, "array<string>")
    ratio = expr("try_divide(ab, sqrt(aa) * sqrt(bb))")
    correlation = when(F.abs(ratio) < NEGLIGIBLE_CORRELATION, 0.0).when(
        F.abs(ratio) > 1, signum(ratio)
    )
    return pairs.join(merged, ["a", "b"], "left").select(
        get(names_array, expr("int(a)")).alias("column_a"),
        get(names_array, expr("int(b)")).alias("column_b"),
        expr("bigint(coalesce(n, 0)) as pair_rows"),
        correlation.otherwise(ratio).alias("correlation"),
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over the rows where column j is also finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (_batch_moments(batch) for batch in batches if len(batch))
    first = next(partials, None)
    if first is not None:
        n, mean, squares, products = reduce(_merge, partials, first)
        a, b = np.nonzero(np.triu(n))
        arrays = [
            a,
            b,
            n[a, b],
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(
            arrays, names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
        )


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=float
    )
    is_finite = np.isfinite(values)
    values[~is_finite] = 0
    origin = np.take_along_axis(values, is_finite.argmax(axis=1, keepdims=True), axis=1)
    mask = is_finite.astype(float)
    shifted = (values - origin) * mask

    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offset = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        origin + offset,
        raw_squares - sums * offset,
        shifted @ shifted.T - sums * offset.T,
    )
    for i, j in zip(
        *np.nonzero(moments.squares < CANCELLATION_THRESHOLD * raw_squares)
    ):
        pair_values = values[[i, j]][:, is_finite[i] & is_finite[j]]
        pair_shifted = pair_values - pair_values[:, :1]
        centered_i, centered_j = pair_shifted - pair_shifted.mean(axis=1, keepdims=True)
        moments.mean[i, j], moments.squares[i, j] = (
            pair_values[0, 0] + pair_shifted[0].mean(),
            centered_i @ centered_i,
        )
        moments.products[i, j] = moments.products[j, i] = centered_i @ centered_j
    return moments


def _merge(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )
