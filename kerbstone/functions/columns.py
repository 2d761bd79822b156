"""General-purpose helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, used_names: set[str]) -> str:
    """Return ``name``, with a numeric suffix on a case-insensitive collision, and record it in ``used_names``."""
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    unique_name = next(
        candidate
        for candidate in candidates
        if candidate.upper().casefold() not in used_names
    )
    used_names.add(unique_name.upper().casefold())
    return unique_name


def cast_to_strings(names: Iterable[str]) -> dict[str, Column]:
    """Map each column name to that column cast to string."""
    return {name: col(name).cast("string") for name in names}


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in types]


def float_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, "float", "double")


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(
        df, "tinyint", "smallint", "int", "bigint", "float", "double"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def complex_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or string-keyed map from a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def to_canonical_strings(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast the columns to strings that are equal if and only if the original values are equal."""
    float_cols = float_columns(df)
    # Adding zero normalises -0.0 to 0.0; they compare equal but have different string representations.
    return [
        expr(f"string({quote_identifier(name)}{' + 0D' if name in float_cols else ''})")
        for name in columns
    ]


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 digest that is identical for rows with equal values in ``columns``."""
    return unhex(sha2(to_json(array(*to_canonical_strings(df, columns))), 256))
