"""Helpers for unpivoting and aggregating many columns in one scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, inline, lit, posexplode, struct

from kerbstone.functions.columns import complex_literal


def unpivot_by_position(
    df: DataFrame, values: Iterable[Column | str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` into ``position`` and ``value`` columns, keeping ``id_columns`` on every row.

    Grouping by position and naming the groups afterwards is about twice as fast as grouping by name.
    """
    return df.select(*id_columns, posexplode(array(*values)).alias("position", "value"))


def map_positions_to_names(
    df: DataFrame, names: Iterable[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace ``position`` with ``output_column``, which holds the corresponding entry of ``names``."""
    name_expr = get(complex_literal(list(names), "array<string>"), "position")
    return df.select(
        *[
            name_expr.alias(output_column) if column == "position" else column
            for column in df.columns
        ]
    )


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]], *output_columns: str
) -> DataFrame:
    """Return one row per entry, even for empty input: ``column_name``, then its aggregates as ``output_columns``."""
    structs = [struct(lit(column), *exprs) for column, exprs in aggregates.items()]
    return (
        df.agg(array(*structs).alias("rows"))
        .select(inline("rows"))
        .toDF("column_name", *output_columns)
    )
