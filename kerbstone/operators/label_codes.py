"""Label encoding backed by a lookup table of ``column_name``, ``raw_value`` and integer ``code``.

The lookup stays a DataFrame throughout, so columns may have any cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from kerbstone.functions.columns import cast_to_strings, complex_literal
from kerbstone.operators.execution import (
    Measured,
    create_local_dataframe,
    checkpoint_with_stats,
)
from kerbstone.operators.joins import skew_aware_join
from kerbstone.operators.lookups import Lookup, split_lookups_by_name
from kerbstone.operators.ordering import with_row_number_adaptive
from kerbstone.operators.reshape import map_positions_to_names, unpivot_by_position

LABEL_KEY = ["column_name", "raw_value"]


def distinct_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as ``column_name`` and string ``raw_value``, in one scan."""
    labels_df = (
        unpivot_by_position(df, cast_to_strings(columns).values()).dropna().distinct()
    )
    return map_positions_to_names(labels_df, columns).toDF(*LABEL_KEY)


def build_fixed_lookup(
    spark: SparkSession, codes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Build a lookup table from per-column label-to-code mappings."""
    rows = [
        (column, label, code)
        for column, mapping in codes.items()
        for label, code in mapping.items()
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, raw_value string, code int"
    ).coalesce(1)


def encode_fixed(df: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Encode labels using fixed per-column mappings. Unmapped labels become null."""
    return df.withColumns(
        {
            column: try_element_at(complex_literal(mapping, "map<string,int>"), column)
            for column, mapping in codes.items()
        }
    )


def assign_label_codes(labels: Measured, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Build a lookup of 0-based codes per column, sorting ``numeric_cols`` numerically and the rest as strings."""
    numeric_value = when(
        col("column_name").isin(*numeric_cols), col("raw_value").try_cast("double")
    )
    numbered_df = with_row_number_adaptive(
        labels, "place", [numeric_value, "raw_value"], ["column_name"]
    )
    return numbered_df.selectExpr(*LABEL_KEY, "int(place - 1) as code")


def extend_lookup(
    lookup_df: DataFrame, labels_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the lookup and append unseen labels (``is_new``), numbered after each column's maximum code."""
    existing_df = checkpoint_with_stats(
        lookup_df.select(*LABEL_KEY, "code").distinct()
    ).frame
    unseen_df = assign_label_codes(
        checkpoint_with_stats(labels_df.join(existing_df, LABEL_KEY, "left_anti")),
        numeric_cols,
    )
    max_codes = checkpoint_with_stats(
        existing_df.groupBy("column_name").agg(F.max("code").alias("greatest"))
    )
    with_max_code_df = skew_aware_join(unseen_df, max_codes, ["column_name"])
    new_codes_df = with_max_code_df.selectExpr(
        *LABEL_KEY, "coalesce(greatest, -1) + 1 + code as code", "true as is_new"
    )
    return existing_df.withColumn("is_new", lit(False)).unionByName(new_codes_df)


def get_column_lookup(lookup_df: DataFrame, column: str) -> DataFrame:
    """Return the ``raw_value`` and ``code`` pairs for one column."""
    return lookup_df.where(col("column_name") == column).select("raw_value", "code")


def encode_labels(
    df: DataFrame, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace labels with their codes. Unknown labels become null; labels with several codes use the smallest."""
    for column, code_lookup in _build_column_lookups(
        lookup_df, columns, "raw_value", "code"
    ).items():
        df = code_lookup.add(df, column, col(column).cast("string"))
    return df


def decode_labels(
    df: DataFrame, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace codes with their labels. Unknown codes pass through as strings."""
    for column, label_lookup in _build_column_lookups(
        lookup_df, columns, "code", "raw_value"
    ).items():
        df = label_lookup.add(df, f"_label_{column}", col(column))
    decoded_cols = {
        column: coalesce(f"_label_{column}", code)
        for column, code in cast_to_strings(columns).items()
    }
    return df.withColumns(decoded_cols).drop(
        *[f"_label_{column}" for column in columns]
    )


def _build_column_lookups(
    lookup_df: DataFrame, columns: Sequence[str], key_col: str, value_col: str
) -> dict[str, Lookup]:
    filtered_df = lookup_df.where(col("column_name").isin(*columns))
    return split_lookups_by_name(
        checkpoint_with_stats(
            filtered_df.groupBy("column_name", key_col).agg(
                F.min(value_col).alias(value_col)
            )
        ),
        columns,
    )
