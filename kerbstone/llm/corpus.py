"""Shared operator helpers for the standard document schema and passthrough columns."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from kerbstone.operators.bloom import BloomFilter
from kerbstone.operators.scratch import Scratch

WHITESPACE = " \t\n\x0b\x0c\r"


def as_documents(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and a ``row`` struct containing the full input row.

    Nesting the input columns in a struct prevents name collisions with intermediate columns.
    """
    return df.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        struct("*").alias("row"),
    )


def with_result_columns(
    df: DataFrame, results: Mapping[str, Column | str]
) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns, replacing input columns of the same name."""
    result_names = {name.lower() for name in results}
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    result_cols = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in results.items()
    ]
    return df.select(*passthrough_cols, *result_cols)


def with_result_fields(df: DataFrame, result: Column) -> DataFrame:
    """Like ``with_result_columns``, but take the results from the fields of a struct column."""
    packed = df.select("row", result.alias("result"))
    return with_result_columns(
        packed,
        {name: f"result.{name}" for name in packed.schema["result"].dataType.names},
    )


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. For pure ASCII text, ``lower`` is equivalent to ``translate`` and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def doc_id_sort_key() -> Column:
    """Return a numeric sort key for ``doc_id`` that orders nulls last."""
    return coalesce("doc_id", lit(2**63 - 1))


DOCUMENT_KEY = ["doc_order", "doc_variant"]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, which sort by ``doc_id`` and distinguish texts with the same id."""
    return documents.withColumns(
        {"doc_order": doc_id_sort_key(), "doc_variant": xxhash64("text")}
    )


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    on: list[str],
    scratch: Scratch,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's aggregates, tolerating heavily skewed join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join read directly
    from a shuffle. An aggregation breaks that pattern, so the aggregates are materialized first.
    """
    return df.join(scratch.table(aggregates).hint("shuffle_hash"), on, how)


def left_join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join narrow results with at most one row per ``DOCUMENT_KEY``. A hash join avoids sorting the texts."""
    return documents.join(results.hint("shuffle_hash"), DOCUMENT_KEY, "left")


def inner_join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Inner-join narrow results with at most one row per ``DOCUMENT_KEY``.

    ``results`` must be materialized. A Bloom filter drops most unmatched documents before the shuffle.
    """
    join_key = struct(*DOCUMENT_KEY)
    candidates, _ = BloomFilter.of(results, join_key, results.count()).split(
        documents, join_key
    )
    return candidates.join(results.hint("shuffle_hash"), DOCUMENT_KEY)
