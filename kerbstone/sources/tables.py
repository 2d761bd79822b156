"""Readers for the accident tables, from a data directory or from Parquet or CSV paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit, raise_error
from pyspark.sql.types import StructType

from kerbstone import schemas
from kerbstone.functions.dates import DAY_FIRST_FORMAT
from kerbstone.operators.validation import conform
from kerbstone.sources.files import (
    read_csv_header,
    is_parquet,
    read_csv_columns,
    read_parquet,
    read_saved_csv,
    read_saved_csv_schema,
)
from kerbstone.vocabulary import KEY

# The feature table is omitted because its schema depends on the input data.
DECLARED_SCHEMAS = {
    "accidents": schemas.ACCIDENTS,
    "accident_feed": schemas.ACCIDENT_FEED,
    "accident_lines": schemas.ACCIDENT_LINES,
    "code_lookup": schemas.CODE_LOOKUP,
    "indicator_levels": schemas.INDICATOR_LEVELS,
    "england_deprivation": schemas.ENGLAND_DEPRIVATION,
    "wales_deprivation": schemas.WALES_DEPRIVATION,
    "area_mood": schemas.AREA_MOOD,
}
# Alternative column headers used in the published source files.
ACCIDENT_ALIASES = {"date": "accident_date", "time": "accident_time"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), DECLARED_SCHEMAS.get(name))


def read_accidents(
    spark: SparkSession, path: str, date_layout: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Read raw accidents with exactly the declared schema, failing on a missing column or type mismatch.

    A CSV line that is malformed, has no key or contains an unparseable number fails the job; ``ingest_lines``
    quarantines such lines instead. Its output is also valid input here: dates are formatted back to
    strings using ``date_layout``.
    """
    if not is_parquet(spark, path):
        accidents = read_csv_columns(
            spark, path, schemas.ACCIDENTS, ACCIDENT_ALIASES, strict=True
        )
        return accidents.withColumn(
            KEY, coalesce(KEY, raise_error(lit(f"A line of {path} has no {KEY}")))
        )
    accidents = read_parquet(spark, path)
    if ("accident_date", "date") in accidents.dtypes:
        accidents = accidents.withColumn(
            "accident_date", date_format("accident_date", date_layout)
        )
    return conform(accidents, schemas.ACCIDENTS, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet(spark, path):
        return read_parquet(spark, path)
    schema = read_saved_csv_schema(spark, path) or schemas.feature_schema(
        read_csv_header(spark, path)
    )
    return read_saved_csv(spark, path, schema, multi_line=False)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_schema(spark, path, schemas.CODE_LOOKUP)


def read_indicator_levels(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_schema(spark, path, schemas.INDICATOR_LEVELS)


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if is_parquet(spark, path):
        return conform(read_parquet(spark, path), schema, path)
    return read_saved_csv(spark, path, schema)
