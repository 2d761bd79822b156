"""Frequency counts, proportions and rankings for categorical columns.

All operators count first, using map-side partial aggregation, so heavily skewed values add no
extra cost. Counts are stored in a column named ``rows``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from kerbstone.functions.columns import cast_to_strings, complex_literal
from kerbstone.functions.numbers import percent
from kerbstone.operators.execution import checkpoint_with_stats
from kerbstone.operators.ordering import top_n_rows, with_row_number_adaptive
from kerbstone.operators.reshape import map_positions_to_names, unpivot_by_position


def count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``rows`` per combination of ``keys``, including nulls."""
    return df.groupBy(*keys).agg(count("*").alias("rows"))


def value_counts(
    df: DataFrame, columns: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``column_name``, ``category`` (including null) and ``group_cols`` in one scan."""
    counts_df = count_rows(
        unpivot_by_position(df, columns.values(), group_cols),
        "position",
        col("value").alias("category"),
        *group_cols,
    )
    return map_positions_to_names(counts_df, columns)


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's ``share`` of non-null rows and its frequency rank (``place``).

    Both are null for the null category.
    """
    counts = checkpoint_with_stats(value_counts(df, cast_to_strings(columns)))
    is_not_null = isnotnull("category")
    column_totals_df = (
        counts.frame.where(is_not_null)
        .groupBy("column_name")
        .agg(F.sum("rows").alias("filled"))
    )
    ranked_df = with_row_number_adaptive(
        counts, "place", [~is_not_null, desc("rows"), "category"], ["column_name"]
    )
    return ranked_df.join(broadcast(column_totals_df), "column_name", "left").select(
        "column_name",
        "category",
        "rows",
        when(is_not_null, try_divide("rows", "filled")).alias("share"),
        when(is_not_null, col("place")).alias("place"),
    )


def most_frequent(counts_df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent non-null values, ranked in ``place``. Ties go to the smaller value."""
    return top_n_rows(
        counts_df.dropna(subset=[column]), n, "place", [-col("rows"), column]
    )


def percent_within(*group_cols: str) -> Column:
    """Return each count in ``rows`` as a percentage of its group's total."""
    return percent("rows", F.sum("rows").over(Window.partitionBy(*group_cols)))


def two_way_counts(df: DataFrame, pairs: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Compute ``rows`` and ``given_percent`` per value combination for all column pairs in one scan.

    Each entry in ``pairs`` is (given column, other column, whether to include the other column's nulls).
    Values are cast to strings. Rows with a null given value are excluded from that pair.
    """
    given_value = col("value.given_value")
    other_value = col("value.other_value")
    pair_structs = [
        struct(*pair[:2]).cast("struct<given_value string, other_value string>")
        for pair in pairs
    ]
    given_name, other_name, include_nulls = (
        get(lit(list(field_values)), "position") for field_values in zip(*pairs)
    )
    unpivoted_df = unpivot_by_position(df, pair_structs).where(
        given_value.isNotNull() & (other_value.isNotNull() | include_nulls)
    )
    return count_rows(unpivoted_df, "position", given_value, other_value).select(
        given_name.alias("given_column"),
        other_name.alias("other_column"),
        "given_value",
        "other_value",
        "rows",
        percent_within("position", "given_value").alias("given_percent"),
    )


def class_rate(
    counts_df: DataFrame, group_col: str, class_col: str, label: object
) -> DataFrame:
    """Return labelled ``rows``, ``class_rows`` and ``class_percent`` for each group that contains ``label``."""
    class_count = F.sum(when(col(class_col) == label, col("rows")))
    non_null_df = counts_df.dropna(subset=[group_col, class_col])
    totals_df = non_null_df.groupBy(group_col).agg(
        F.sum("rows").alias("rows"), class_count.alias("class_rows")
    )
    return totals_df.where("class_rows > 0").withColumn(
        "class_percent", percent("class_rows", "rows")
    )


def crosstab(
    df: DataFrame, pivot_col: str, pivot_values: Sequence, index_col: str
) -> DataFrame:
    """Count ``rows`` for every combination of two columns' non-null values, using 0 for absent combinations.

    ``pivot_values`` lists the possible values of ``pivot_col``; ``index_col`` may have any cardinality.
    """
    counts_df = checkpoint_with_stats(
        count_rows(df, pivot_col, index_col).dropna()
    ).frame
    levels = explode(
        complex_literal(
            list(pivot_values), f"array<{dict(counts_df.dtypes)[pivot_col]}>"
        )
    ).alias(pivot_col)
    observed_levels_df = (
        counts_df.where(col(pivot_col).isin(*pivot_values)).select(pivot_col).distinct()
    )
    zeros_df = (
        counts_df.select(index_col)
        .distinct()
        .select(levels, index_col, lit(0))
        .join(broadcast(observed_levels_df), pivot_col)
    )
    return (
        counts_df.union(zeros_df)
        .groupBy(pivot_col, index_col)
        .agg(F.sum("rows").alias("rows"))
    )


def count_changes(
    df: DataFrame, changes: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count ``rows_before`` and ``rows_after`` per ``category`` for (before, after) column pairs in one scan."""
    transitions = {
        name: struct(old.alias("old"), new.alias("new"))
        for name, (old, new) in changes.items()
    }
    unpivoted_df = value_counts(df, transitions).selectExpr(
        "column_name",
        "stack(2, category.old, rows, 0L, category.new, 0L, rows) as (category, old, new)",
    )
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after")
    )
