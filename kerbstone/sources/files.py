"""CSV and Parquet I/O. Readers accept plain paths and versioned tables; writers are passed to ``publish`` or ``export``."""

import json
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from kerbstone.functions.columns import any_of, columns_of_type, quote_identifier
from kerbstone.operators.validation import require_columns
from kerbstone.sources.parts import PartedTable
from kerbstone.sources.paths import first_file_name, read_text, write_text
from kerbstone.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Writer,
    mark_complete,
    resolve_table_path,
)

# RFC 4180 quoting and no trimming. Spark's defaults escape with a backslash, lose NUL characters inside
# quotes and, on write, strip trailing spaces that are significant in some labels.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Compressed and multiline files are not splittable (one task reads each), so cap their size.
MAX_ROWS_PER_CSV_FILE = 1_000_000
# Sidecar file that stores a CSV table's schema and whether it has multiline records.
CSV_LAYOUT_FILE = "_layout.json"


def csv_writer(
    df: DataFrame, compression: str | None = None, encoding: str = "UTF-8"
) -> Writer:
    def write(path: str) -> None:
        string_columns = [
            col(quote_identifier(name)) for name in columns_of_type(df, "string")
        ]
        observation = Observation()
        has_newline = any_of(
            column.contains(newline) for column in string_columns for newline in "\r\n"
        )
        writer = df.observe(observation, count_if(has_newline).alias("breaks")).write
        writer.options(
            **CSV_DIALECT,
            **NO_SUCCESS_MARKER_OPTIONS,
            maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE,
        )
        writer.csv(path, compression=compression, encoding=encoding)
        multi_line = observation.get["breaks"] > 0 or any(
            newline in name for name in df.columns for newline in "\r\n"
        )
        layout = {"schema": df.schema.jsonValue(), "multi_line": multi_line}
        write_text(df.sparkSession, f"{path}/{CSV_LAYOUT_FILE}", json.dumps(layout))
        mark_complete(df.sparkSession, path)

    return write


def parquet_writer(df: DataFrame, compression: str | None = None) -> Writer:
    return partial(
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet, compression=compression
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path or its data files are named ``*.parquet``. Anything else is treated as CSV."""
    return path.rstrip("/").endswith(".parquet") or first_file_name(
        spark, resolve_table_path(spark, path)
    ).endswith(".parquet")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    resolved_path = resolve_table_path(spark, path)
    if resolved_path != path and (partitioned_table := PartedTable.open(spark, path)):
        return partitioned_table.read()
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        resolved_path
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.csv(resolve_table_path(spark, path), **CSV_DIALECT).columns


def read_saved_csv_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved by ``csv_writer``, or None if the table was written externally."""
    layout = _read_csv_layout(spark, path)
    return StructType.fromJson(layout["schema"]) if layout else None


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read ``csv_writer`` output losslessly, including embedded newlines and empty strings.

    Files are splittable unless they have multiline records; for externally written tables, ``multi_line``
    sets whether to expect them. A header or type mismatch raises an error instead of producing nulls.
    """
    options = {
        "multiLine": _read_csv_layout(spark, path).get("multi_line", multi_line),
        # With a null sentinel that matches no value, an unquoted empty field is null and a quoted one is an empty string.
        "nullValue": uuid.uuid4().hex,
        "maxColumns": len(schema) + 1,
    }
    return spark.read.csv(
        resolve_table_path(spark, path),
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_DIALECT,
        **options,
    )


def read_csv_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from a source CSV by header name, ignoring any extra columns.

    ``aliases`` maps alternative headers to schema names. Only empty fields and unparseable numbers become
    null. If ``strict``, an unparseable number raises an error, as does a fraction in an integer column,
    malformed quoting or a line with the wrong number of fields. ``multi_line`` allows newlines in
    values, but makes files unsplittable.
    """
    reader = spark.read.options(
        **CSV_DIALECT, encoding=encoding, multiLine=multi_line, enforceSchema=False
    )
    if strict:
        reader.options(
            mode="FAILFAST", columnPruning=False, unescapedQuoteHandling="RAISE_ERROR"
        )
    raw_df = reader.csv(resolve_table_path(spark, path)).withColumnsRenamed(
        dict(aliases or {})
    )
    require_columns(raw_df.columns, schema.names, path)
    numeric_columns = {
        field.name: _parse_number(field, strict)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    return raw_df.select(*schema.names).withColumns(numeric_columns)


def _parse_number(field: StructField, strict: bool) -> Column:
    # Cast via double, because integers in a column with nulls are often exported as '4.0'.
    raw = col(field.name)
    parsed = raw.try_cast("double").try_cast(field.dataType)
    if not strict:
        return parsed
    parse_error = raise_error(
        concat(
            lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), raw
        )
    )
    return when(raw.isNull() | (parsed == raw.try_cast("double")), parsed).otherwise(
        parse_error
    )


def _read_csv_layout(spark: SparkSession, path: str) -> dict:
    return json.loads(
        read_text(spark, f"{resolve_table_path(spark, path)}/{CSV_LAYOUT_FILE}") or "{}"
    )
