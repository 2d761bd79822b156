"""Missing value detection and analysis of how missingness depends on other columns.

A value is missing if it is null, NaN, or equal to its column's placeholder. ``placeholders`` maps
column names to placeholder strings.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnan,
    isnull,
    lit,
    nullif,
    posexplode,
    when,
)

from kerbstone.functions.columns import any_of, cast_to_strings, float_columns
from kerbstone.functions.numbers import chi_square_p_value, percent, sum_if
from kerbstone.operators.execution import create_local_dataframe, checkpoint_with_stats
from kerbstone.operators.reshape import (
    aggregate_columns,
    map_positions_to_names,
    unpivot_by_position,
)

Placeholders = Mapping[str, str]
ColumnPairs = Sequence[tuple[str, str]]

MIN_P_VALUE = 1e-100
_PAIR_KEY = ["missing_column", "other_column"]


def missing_flags(
    df: DataFrame, columns: Iterable[str], placeholders: Placeholders
) -> dict[str, Column]:
    """Return a non-null boolean expression per column that is true where the value is missing."""
    float_cols = float_columns(df)
    flags = {}
    for name in columns:
        flags[name] = isnull(name)
        if name in float_cols:
            flags[name] |= isnan(name)
        if name in placeholders:
            flags[name] |= col(name) == placeholders[name]
    return flags


def placeholder_to_null(column: str, placeholder: str | None) -> Column:
    """Replace the column's placeholder with null."""
    return col(column) if placeholder is None else nullif(column, lit(placeholder))


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns(df)}
    )


def missing_to_null(df: DataFrame, placeholders: Placeholders) -> DataFrame:
    return nan_to_null(df).withColumns(
        {
            name: placeholder_to_null(name, placeholder)
            for name, placeholder in placeholders.items()
        }
    )


def complete_rows(
    df: DataFrame, placeholders: Placeholders, exempt: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with no missing values, ignoring the ``exempt`` columns."""
    required_cols = [name for name in df.columns if name not in exempt]
    return df.where(~any_of(missing_flags(df, required_cols, placeholders).values()))


def missing_value_rates(df: DataFrame, placeholders: Placeholders) -> DataFrame:
    """Return each column's ``null_rows`` (including NaN), ``placeholder_rows`` and combined ``missing_percent``."""
    row_count = count("*")
    zero = lit(0).cast("long")
    placeholder_counts = {
        name: count_if(col(name) == placeholder)
        for name, placeholder in placeholders.items()
    }
    count_exprs = {
        name: [count_if(is_null), placeholder_counts.get(name, zero), row_count]
        for name, is_null in missing_flags(df, df.columns, {}).items()
    }
    counts_df = aggregate_columns(
        df, count_exprs, "null_rows", "placeholder_rows", "rows"
    )
    missing_count = col("null_rows") + col("placeholder_rows")
    return counts_df.withColumn("missing_percent", percent(missing_count, "rows")).drop(
        "rows"
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Return ``missing_value_rates`` for a table that has no placeholders."""
    return missing_value_rates(df, {}).drop("placeholder_rows")


def missing_rates_by_subset(
    df: DataFrame, subsets: Mapping[str, Column], placeholders: Placeholders
) -> DataFrame:
    """Compute every column's missing rate within each named, non-empty subset of the rows.

    Rows are pre-aggregated by missingness pattern and subset membership, so only the few distinct
    patterns are exploded by subset and column.
    """
    flags = missing_flags(df, df.columns, placeholders)
    pattern_cols = [
        array(*subsets.values()).alias("member"),
        array(*flags.values()).alias("gaps"),
    ]
    patterns_df = df.groupBy(*pattern_cols).agg(count("*").alias("rows"))
    membership_df = patterns_df.select(
        "gaps", "rows", posexplode("member").alias("position", "is_member")
    )
    exploded_df = map_positions_to_names(
        membership_df.where("is_member"), subsets, "subset_name"
    ).select("subset_name", "rows", posexplode("gaps").alias("position", "is_gap"))
    counts_df = exploded_df.groupBy("subset_name", "position").agg(
        F.sum("rows").alias("subset_rows"),
        sum_if(col("is_gap"), "rows").alias("missing_rows"),
    )
    return map_positions_to_names(counts_df, flags).withColumn(
        "missing_percent", percent("missing_rows", "subset_rows")
    )


def counts_by_category(
    df: DataFrame, pairs: ColumnPairs, placeholders: Placeholders
) -> DataFrame:
    """Count ``missing_rows`` and ``present_rows`` of one column per non-null ``category`` of another.

    ``pairs`` lists the ``(missing_column, other_column)`` pairs; all are counted in one scan.
    """
    flags = missing_flags(
        df, dict.fromkeys(missing_col for missing_col, _ in pairs), placeholders
    )
    flag_cols = {name: f"_missing_{position}" for position, name in enumerate(flags)}
    flagged_df = df.withColumns({flag_cols[name]: flag for name, flag in flags.items()})
    other_cols = cast_to_strings(dict.fromkeys(other_col for _, other_col in pairs))
    categories_df = unpivot_by_position(
        flagged_df, other_cols.values(), list(flag_cols.values())
    ).dropna(subset=["value"])
    counts_df = categories_df.groupBy("position", col("value").alias("category")).agg(
        count("*").alias("rows"),
        array(*map(count_if, flag_cols.values())).alias("gaps"),
    )
    missing_counts = posexplode("gaps").alias("position", "missing_rows")
    contingency_df = map_positions_to_names(
        map_positions_to_names(counts_df, other_cols, "other_column").select(
            "*", missing_counts
        ),
        flags,
        "missing_column",
    )
    is_requested_pair = any_of(
        (col("missing_column") == name)
        & col("other_column").isin([b for a, b in pairs if a == name])
        for name in flags
    )
    present_count = col("rows") - col("missing_rows")
    return contingency_df.where(is_requested_pair).select(
        *_PAIR_KEY, "category", "missing_rows", present_count.alias("present_rows")
    )


def distribution_shift(
    df: DataFrame, pairs: ColumnPairs, placeholders: Placeholders
) -> DataFrame:
    """Return ``counts_by_category`` with each category's share of missing, present and total rows."""
    return _with_marginal_totals(
        counts_by_category(df, pairs, placeholders)
    ).selectExpr(
        *_PAIR_KEY,
        "category",
        "missing_rows",
        "present_rows",
        "try_divide(missing_rows, all_missing) as share_of_missing",
        "try_divide(present_rows, all_present) as share_of_present",
        "(missing_rows + present_rows) / (all_missing + all_present) as share_of_all",
    )


def independence_tests(
    df: DataFrame, pairs: ColumnPairs, placeholders: Placeholders
) -> DataFrame:
    """Run Pearson's chi-square test of independence between missingness and the other column for each pair.

    Yates' correction applies at one degree of freedom. Pairs with zero degrees of freedom have ``p_value`` 1.
    """
    contingency_df = _with_marginal_totals(counts_by_category(df, pairs, placeholders))
    contingency_df = contingency_df.where(
        "all_missing > 0 and all_present > 0 and categories > 1"
    )
    share = expr("(missing_rows + present_rows) / (all_missing + all_present)")
    expected_missing = share * col("all_missing")
    expected_present = share * col("all_present")
    # A category's missing and present counts have the same absolute deviation from their expected values.
    deviation = F.abs(col("missing_rows") - expected_missing)
    corrected_deviation = greatest(
        deviation - when(col("categories") == 2, 0.5).otherwise(0.0), lit(0.0)
    )
    terms = corrected_deviation**2 * (1 / expected_missing + 1 / expected_present)
    stats_df = contingency_df.groupBy(*_PAIR_KEY).agg(
        (count("*") - 1).alias("dof"), F.sum(terms).alias("chi_square")
    )

    pairs_df = create_local_dataframe(
        df.sparkSession, pairs, "missing_column string, other_column string"
    )
    results_df = pairs_df.join(stats_df, _PAIR_KEY, "left").fillna(
        0, ["dof", "chi_square"]
    )
    p_value = chi_square_p_value(col("chi_square"), greatest("dof", lit(1)))
    return results_df.withColumn(
        "p_value", when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )


def _with_marginal_totals(contingency_df: DataFrame) -> DataFrame:
    contingency_df = checkpoint_with_stats(contingency_df).frame
    pair_totals_df = contingency_df.groupBy(*_PAIR_KEY).agg(
        F.sum("missing_rows").alias("all_missing"),
        F.sum("present_rows").alias("all_present"),
        count("*").alias("categories"),
    )
    return contingency_df.join(broadcast(pair_totals_df), _PAIR_KEY)
