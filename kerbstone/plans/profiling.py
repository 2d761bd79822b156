"""Exact and approximate profiling of the raw columns and their distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbstone.functions.columns import columns_of_type, numeric_columns
from kerbstone.operators import distributions, sketches
from kerbstone.operators.execution import run_concurrently
from kerbstone.operators.frequencies import value_shares
from kerbstone.operators.missing import missing_to_null
from kerbstone.operators.profile import profile_columns, summarise
from kerbstone.sources.tables import read_table
from kerbstone.vocabulary import AREA, COUNT_COLUMNS, ID_COLUMNS, PLACEHOLDERS

__all__ = [
    "approx_distinct_counts",
    "approx_frequent_areas",
    "approx_numeric_quantiles",
    "boxplot_stats",
    "category_frequencies",
    "coordinate_deciles",
    "count_densities",
    "numeric_histograms",
    "numeric_summary",
    "table_profile",
]

COORDINATES = ("longitude", "latitude")
EDUCATION_MEASURES = ("edust_score", "edust_rank")
DECILES_AND_QUARTILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)
# Midpoint of the tolerance range: areas at or above 0.2% must be included, and those below 0.1% excluded.
FREQUENT_AREA_MIN_SHARE = 0.0015


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and exact distinct count."""
    return profile_columns(read_table(spark, data_dir, "accidents"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range, quartiles and skewness of numeric accident columns and education measures."""
    accidents = read_table(spark, data_dir, "accidents")
    england = read_table(spark, data_dir, "england_deprivation")
    accidents_summary, england_summary = run_concurrently(
        spark,
        lambda: summarise(accidents, numeric_columns(accidents)),
        lambda: summarise(england, EDUCATION_MEASURES),
    )
    return accidents_summary.select(lit("accidents").alias("table_name"), "*").union(
        england_summary.select(lit("england_deprivation"), "*")
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and shares for each non-ID string column, to expose placeholders and misspellings."""
    accidents = read_table(spark, data_dir, "accidents").drop(*ID_COLUMNS)
    return value_shares(
        accidents, columns_of_type(accidents, "string")
    ).withColumnRenamed("rows", "accidents")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of casualties and vehicles per accident."""
    return distributions.box_plots(
        read_table(spark, data_dir, "accidents"), COUNT_COLUMNS
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the counts and coordinates, with the number of bins chosen from the data."""
    bins = distributions.histograms(
        read_table(spark, data_dir, "accidents"), [*COUNT_COLUMNS, *COORDINATES]
    )
    return bins.withColumnRenamed("rows", "accidents")


def count_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of casualties and vehicles per accident."""
    return distributions.kernel_densities(
        read_table(spark, data_dir, "accidents"), COUNT_COLUMNS
    )


def coordinate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact edges and row counts of ten equal-frequency bins each for latitude and longitude."""
    bins = distributions.equal_frequency_bins(
        read_table(spark, data_dir, "accidents"), COORDINATES, 10
    )
    return bins.withColumnRenamed("rows", "accidents")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to within 5%, enough to choose between one-hot and label encoding."""
    return sketches.estimate_distinct(read_table(spark, data_dir, "accidents"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles and quartiles of the coordinates and counts in one scan, with at most 0.1% rank error."""
    columns = [
        "location_easting_osgr",
        "location_northing_osgr",
        *COORDINATES,
        *COUNT_COLUMNS,
    ]
    return sketches.estimate_quantiles(
        read_table(spark, data_dir, "accidents"), columns, DECILES_AND_QUARTILES
    )


def approx_frequent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent areas: all above 0.2% of accidents with a known area, and none below 0.1%."""
    accidents = missing_to_null(read_table(spark, data_dir, "accidents"), PLACEHOLDERS)
    frequent_areas = sketches.estimate_frequent(
        accidents, AREA, FREQUENT_AREA_MIN_SHARE
    )
    return frequent_areas.withColumnRenamed("rows_estimate", "accidents_estimate")
