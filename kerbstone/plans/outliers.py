"""Outlier detection on casualty counts, vehicle counts and accident locations."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.distributions import box_plots, kernel_densities
from kerbstone.operators.execution import create_local_dataframe
from kerbstone.operators.outlier_factor import outlier_factors
from kerbstone.operators.zscores import (
    fit_outlier_passes,
    fit_z_scales,
    outliers_with_reason,
    without_outliers,
)
from kerbstone.sources.files import parquet_writer, read_parquet
from kerbstone.sources.tables import read_table
from kerbstone.sources.versions import publish
from kerbstone.vocabulary import CASUALTIES, COUNT_COLUMNS, KEY, VEHICLES
from kerbstone.workspace import new_scratch_path

__all__ = [
    "boxplots_without_outliers",
    "count_zscores",
    "densities_without_outliers",
    "local_outlier_factor",
    "location_outlier_factor",
    "outlier_cutoff_search",
    "outlier_quarantine",
]

CUTOFF_SEARCH_SCHEMA = "column_name string, cutoff int, rows_in bigint, rows_over bigint, is_chosen boolean"


def count_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute z-scores of each accident's casualty and vehicle counts."""
    accidents = read_table(spark, data_dir, "accidents")
    casualty_scale, vehicle_scale = fit_z_scales(accidents, COUNT_COLUMNS)
    return accidents.select(
        KEY,
        casualty_scale.score.alias("casualties_z"),
        vehicle_scale.score.alias("vehicles_z"),
    )


def outlier_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each z-score cutoff would remove per outlier pass, and flag the lowest that removes at most 1%."""
    candidates = [
        (
            outlier_pass.scale.column,
            cutoff,
            outlier_pass.rows_in,
            rows_over,
            cutoff == outlier_pass.cutoff,
        )
        for outlier_pass in fit_outlier_passes(
            read_table(spark, data_dir, "accidents"), COUNT_COLUMNS
        )
        for cutoff, rows_over in outlier_pass.rows_over.items()
    ]
    return create_local_dataframe(spark, candidates, CUTOFF_SEARCH_SCHEMA).selectExpr(
        "* except (is_chosen)",
        "try_divide(100D * rows_over, rows_in) as over_percent",
        "is_chosen",
    )


def outlier_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the accidents into ``kept`` and ``quarantine`` tables, and list why each outlier was removed."""
    output_dir = output_dir or new_scratch_path(spark, "outliers")
    accidents = read_table(spark, data_dir, "accidents")
    passes = fit_outlier_passes(accidents, COUNT_COLUMNS)
    inliers = without_outliers(accidents, passes)
    outliers = outliers_with_reason(accidents, passes)
    quarantine_path = f"{output_dir}/quarantine"
    publish(
        spark,
        {
            f"{output_dir}/kept": parquet_writer(inliers),
            quarantine_path: parquet_writer(outliers),
        },
    )
    return read_parquet(spark, quarantine_path, outliers.schema).select(
        KEY, "column_name", "observed", "z_score", "cutoff"
    )


def boxplots_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of casualty and vehicle counts after both outlier passes, to show the remaining tails."""
    return box_plots(_read_accidents_without_outliers(spark, data_dir), COUNT_COLUMNS)


def densities_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of casualty and vehicle counts after both outlier passes."""
    return kernel_densities(
        _read_accidents_without_outliers(spark, data_dir), COUNT_COLUMNS
    )


def _read_accidents_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents = read_table(spark, data_dir, "accidents")
    return without_outliers(accidents, fit_outlier_passes(accidents, COUNT_COLUMNS))


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor of each (casualties, vehicles) pair using the 20 nearest accidents."""
    factors = outlier_factors(
        read_table(spark, data_dir, "accidents"),
        CASUALTIES,
        VEHICLES,
        count_repeats=True,
    )
    return factors.withColumnRenamed("rows", "accidents")


def location_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor of each location. Isolated locations often indicate a wrong coordinate."""
    factors = outlier_factors(
        read_table(spark, data_dir, "accidents"),
        "longitude",
        "latitude",
        count_repeats=False,
    )
    return factors.withColumnRenamed("rows", "accidents")
