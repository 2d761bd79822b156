"""Extend the feature table with new years of data, reusing its existing columns and codes."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    struct,
    substring,
    when,
)

from kerbstone.functions.columns import any_of, complex_literal
from kerbstone.functions.dates import DAY_FIRST_FORMAT
from kerbstone.functions.numbers import total, sum_if
from kerbstone.operators.execution import (
    break_codegen_stage,
    checkpoint_with_stats,
    ensure_parallelism,
)
from kerbstone.operators.joins import skew_aware_join
from kerbstone.operators.label_codes import decode_labels, encode_labels
from kerbstone.operators.one_hot import labels_set, level_number
from kerbstone.operators.scratch import Scratch
from kerbstone.plans.cleaning import clean, read_for_cleaning
from kerbstone.plans.dashboard import DISTRICT
from kerbstone.plans.encoding import calendar_columns, plain_features, road_numbers
from kerbstone.plans.imputation import LIGHTING
from kerbstone.session import default_settings
from kerbstone.sources.exports import export
from kerbstone.sources.files import csv_writer, parquet_writer, read_parquet
from kerbstone.sources.parts import WRITE_SETTINGS, PartedTable, list_partitions
from kerbstone.sources.tables import (
    read_features,
    read_indicator_levels,
    read_lookup,
    read_table,
    table_path,
)
from kerbstone.vocabulary import (
    BASELINES,
    CASUALTIES,
    CODED_COLUMNS,
    KEY,
    ENCODED_COLUMN_RENAMES,
    SEED,
    SEVERITY,
)
from kerbstone.workspace import new_scratch_path

__all__ = ["append_feature_year", "encode_new_year"]

_RAW_NAMES = {encoded: raw for raw, encoded in ENCODED_COLUMN_RENAMES.items()}


def encode_with_saved_mappings(
    spark: SparkSession,
    accidents_path: str,
    lookup_path: str,
    levels_path: str,
    output_dir: str,
    seed: int = SEED,
    date_layout: str = DAY_FIRST_FORMAT,
) -> None:
    """Clean and encode a new year's data using a previous year's lookup and indicator levels, without refitting.

    Unseen values get a null code or have no indicator set. Writes three outputs to ``output_dir``: ``features``
    (CSV), ``unseen`` (the unseen values of each affected accident) and ``unseen_values`` (their counts).
    A rerun overwrites all three.
    """
    accidents = read_for_cleaning(spark, accidents_path, date_layout)
    cleaned = ensure_parallelism(clean(accidents, seed).rows, [KEY], scan=accidents)
    levels = sorted(read_indicator_levels(spark, levels_path).collect())
    with Scratch(spark) as scratch:
        encoded = _with_saved_codes(
            cleaned, read_lookup(spark, lookup_path), levels, date_layout
        )
        encoded = _materialize_partitioned_by_unseen(encoded, scratch)
        indexed = encoded.select(
            *plain_features(), *[f"_level_{name}" for name in BASELINES]
        )
        indicators = [
            _indicator_column(level, levels) for level in _non_baseline_levels(levels)
        ]
        unseen = _unseen_values(encoded)
        unseen_counts = (
            unseen.select(inline("unseen")).groupBy("column_name", "raw_value").count()
        )
        writers = {
            "features": csv_writer(
                break_codegen_stage(indexed).select(*plain_features(), *indicators)
            ),
            "unseen": parquet_writer(unseen),
            "unseen_values": parquet_writer(
                unseen_counts.withColumnRenamed("count", "accidents")
            ),
        }
        export(
            spark, {f"{output_dir}/{name}": writer for name, writer in writers.items()}
        )


def append_year(
    initial_features: DataFrame, features: DataFrame, table_dir: str
) -> PartedTable:
    """Upsert ``features`` by key into the multi-year table, creating it from ``initial_features`` if needed.

    The table is partitioned by year, and only partitions that receive rows are rewritten.
    """
    spark = features.sparkSession
    partition_col = _year_partition()
    table = PartedTable.open(spark, table_dir)
    table = table or PartedTable(
        spark, table_dir, initial_features.schema
    ).replace_parts(initial_features, partition_col)
    return table.replace_keys(features, partition_col, KEY)


def districts_year_on_year(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count accidents, fatal accidents and casualties per year and district, with the year-on-year change in accidents.

    Year and district combinations with no accidents are filled with zeros.
    """
    grouped = features.groupBy(_year().alias("accident_year"), DISTRICT, SEVERITY)
    grouped = checkpoint_with_stats(
        grouped.agg(count("*").alias("rows"), F.sum(CASUALTIES).alias("casualties"))
    ).frame
    counts = decode_labels(grouped, lookup, [DISTRICT, SEVERITY])
    years = explode(
        complex_literal(list_partitions(grouped, col("accident_year")), "array<string>")
    ).alias("accident_year")
    dense_counts = counts.unionByName(
        counts.select(DISTRICT).distinct().select(DISTRICT, years),
        allowMissingColumns=True,
    )
    totals = dense_counts.groupBy("accident_year", DISTRICT).agg(
        total("rows").alias("accidents"),
        sum_if(col(SEVERITY) == "Fatal", "rows").alias("fatal_accidents"),
        total("casualties").alias("casualties"),
    )
    previous_year_accidents = lag("accidents").over(
        Window.partitionBy(DISTRICT).orderBy("accident_year")
    )
    return totals.withColumn(
        "accidents_change", col("accidents") - previous_year_accidents
    )


def encode_new_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode a new year with the saved mappings, listing each row's active indicators and columns with unseen values.

    Lighting is reported separately because it is the only indicator group that may have been randomly imputed.
    """
    output_dir = _encode_data_folder(spark, data_dir, output_dir)
    indicators = _non_baseline_levels(
        sorted(read_table(spark, data_dir, "indicator_levels").collect())
    )

    def active_labels(lighting: bool) -> Column:
        names = [
            level.indicator_name
            for level in indicators
            if (level.column_name == LIGHTING) == lighting
        ]
        return labels_set(names, names)

    unseen = read_parquet(spark, f"{output_dir}/unseen").select(
        KEY, col("unseen.column_name").alias("_unseen")
    )
    unseen_lighting = when(array_contains("_unseen", LIGHTING), "unseen")
    labelled_features = read_features(spark, f"{output_dir}/features").select(
        *plain_features(),
        active_labels(lighting=False).alias("indicators"),
        active_labels(lighting=True).alias("_lighting"),
    )
    return skew_aware_join(
        labelled_features, checkpoint_with_stats(unseen), [KEY], hot_keys=False
    ).select(
        *plain_features(),
        "indicators",
        coalesce(unseen_lighting, nullif("_lighting", lit(""))).alias(
            "light_indicator"
        ),
        concat_ws("|", array_remove("_unseen", LIGHTING)).alias("unseen_columns"),
    )


def append_feature_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new year's features into the ``all_years`` table and return year-on-year totals by district."""
    output_dir = _encode_data_folder(spark, data_dir, output_dir)
    previous = read_table(spark, data_dir, "encoded_accidents")
    new = read_features(spark, f"{output_dir}/features")
    all_years = append_year(previous, new, f"{output_dir}/all_years").read()
    return districts_year_on_year(all_years, read_table(spark, data_dir, "code_lookup"))


def _encode_data_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    output_dir = output_dir or new_scratch_path(spark, "new-year")
    input_paths = [
        table_path(data_dir, name)
        for name in ("accidents", "code_lookup", "indicator_levels")
    ]
    encode_with_saved_mappings(spark, *input_paths, output_dir)
    return output_dir


def _with_saved_codes(
    cleaned: DataFrame, lookup: DataFrame, levels: list[Row], date_layout: str
) -> DataFrame:
    """Return the plain features, a ``_level_`` index per one-hot column, and any unseen values in ``_unseen_`` columns.

    Categories are indexed before the lookup joins because strings are expensive to carry through them.
    """
    level_indices = {
        f"_level_{name}": level_number(name, _saved_values(levels, name))
        for name in BASELINES
    }
    unseen_levels = {
        f"_unseen_{name}": when(col(f"_level_{name}") == 0, col(name))
        for name in BASELINES
    }
    derived = break_codegen_stage(cleaned).withColumns(
        {**road_numbers(), **calendar_columns(date_layout), **level_indices}
    )
    derived = derived.withColumns(unseen_levels).withColumnsRenamed(
        ENCODED_COLUMN_RENAMES
    )
    indexed = break_codegen_stage(
        derived.select(*plain_features(), *level_indices, *unseen_levels)
    )

    labels = {f"_label_{name}": col(name).cast("string") for name in CODED_COLUMNS}
    encoded = encode_labels(indexed.withColumns(labels), lookup, CODED_COLUMNS)
    unseen_labels = {
        f"_unseen_{name}": when(isnull(name), col(f"_label_{name}"))
        for name in CODED_COLUMNS
    }
    return encoded.withColumns(unseen_labels).drop(*labels)


def _materialize_partitioned_by_unseen(
    encoded: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize the rows partitioned by ``has_unseen`` so the unseen-value reports scan only affected accidents."""
    has_unseen = any_of(
        isnotnull(f"_unseen_{name}") for name in (*CODED_COLUMNS, *BASELINES)
    )
    with default_settings(encoded.sparkSession, WRITE_SETTINGS):
        return scratch.table(encoded.withColumn("has_unseen", has_unseen), "has_unseen")


def _unseen_values(encoded: DataFrame) -> DataFrame:
    """Return the key of each accident with unseen values and an ``unseen`` array of them, sorted by column name."""
    values = {
        _RAW_NAMES.get(name, name): col(f"_unseen_{name}")
        for name in (*CODED_COLUMNS, *BASELINES)
    }
    entries = [
        struct(lit(name).alias("column_name"), values[name].alias("raw_value"))
        for name in sorted(values)
    ]
    unseen = F.filter(array(*entries), lambda entry: entry["raw_value"].isNotNull())
    return encoded.where("has_unseen").select(KEY, unseen.alias("unseen"))


def _non_baseline_levels(levels: list[Row]) -> list[Row]:
    return [level for level in levels if level.is_baseline != 1]


def _saved_values(levels: list[Row], column: str) -> list[str]:
    return [level.raw_value for level in levels if level.column_name == column]


def _indicator_column(level: Row, levels: list[Row]) -> Column:
    if level.column_name not in BASELINES:
        return lit(0).alias(level.indicator_name)
    level_index = (
        None
        if level.raw_value is None
        else _saved_values(levels, level.column_name).index(level.raw_value) + 1
    )
    return (
        col(f"_level_{level.column_name}")
        .eqNullSafe(level_index)
        .cast("int")
        .alias(level.indicator_name)
    )


def _year() -> Column:
    return substring(KEY, 1, 4)


def _year_partition() -> Column:
    """Return the year as a partition directory name, or ``other`` for keys that do not start with four digits."""
    return when(_year().rlike("^[0-9]{4}"), _year()).otherwise("other")
