"""Missing-value rates and patterns in the raw accidents, used to choose imputation methods."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.functions.numbers import percent
from kerbstone.operators import missing
from kerbstone.operators.frequencies import two_way_counts
from kerbstone.operators.profile import distinct_in_subsets
from kerbstone.schemas import ACCIDENTS
from kerbstone.sources.tables import read_table
from kerbstone.vocabulary import AREA, ATTENDED, KEY, NO_SECOND_ROAD, PLACEHOLDERS

__all__ = [
    "conditional_missing_rates",
    "distinct_among_missing",
    "districts_missing_area",
    "drop_incomplete_rows",
    "fill_rule_evidence",
    "missing_distribution_shift",
    "missing_rate_by_group",
    "missing_rates",
    "missingness_chi_square",
    "placeholders_to_null",
]

SIGNIFICANCE_LEVEL = 0.0001
COLUMNS_WITH_MISSING_VALUES = (
    *PLACEHOLDERS,
    "weather_conditions",
    "road_type",
    "second_road_number",
)

# Each pair is (column with missing values, column that may explain the missingness).
GROUP_PAIRS = tuple(
    product(
        [*PLACEHOLDERS, "weather_conditions"], ["police_force", ATTENDED, "road_type"]
    )
)
SHIFT_PAIRS = (
    ("road_type", "first_road_class"),
    ("road_type", "local_authority_district"),
    ("road_type", "junction_detail"),
    ("second_road_number", "junction_detail"),
    ("trunk_road_flag", "speed_limit"),
)
# Each entry is (column to explain, explanatory column, whether null counts as a category of the latter).
EVIDENCE_PAIRS = (
    ("weather_conditions", "road_surface_conditions", True),
    ("road_surface_conditions", "weather_conditions", True),
    ("junction_control", "junction_detail", False),
    ("second_road_class", "junction_detail", False),
    ("trunk_road_flag", "local_authority_highway", False),
    ("trunk_road_flag", "speed_limit", False),
    ("trunk_road_flag", "road_type", False),
)
# IDs, locations, dates, times and road numbers have too few rows per value for a chi-square test.
_DESCRIPTIVE_COLUMNS = ACCIDENTS.names[
    ACCIDENTS.names.index("police_force") : ACCIDENTS.names.index(AREA)
]
_HIGH_CARDINALITY_COLUMNS = (
    "accident_date",
    "accident_time",
    "first_road_number",
    "second_road_number",
)
TESTED_PAIRS = tuple(
    product(
        ["second_road_number", "road_type"],
        [
            name
            for name in _DESCRIPTIVE_COLUMNS
            if name not in _HIGH_CARDINALITY_COLUMNS
        ],
    )
)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's missing rate, counting both nulls and placeholders."""
    return missing.missing_value_rates(
        read_table(spark, data_dir, "accidents"), PLACEHOLDERS
    )


def conditional_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing rates among rows that lack a given column, to show which columns are missing together.

    Rates are also reported for accidents without a second road and for urban accidents.
    """
    accidents = read_table(spark, data_dir, "accidents")
    subsets = {
        **missing.missing_flags(accidents, COLUMNS_WITH_MISSING_VALUES, PLACEHOLDERS),
        "no_second_road": col("second_road_class") == NO_SECOND_ROAD,
        "urban": col("urban_or_rural_area") == "Urban",
    }
    return missing.missing_rates_by_subset(accidents, subsets, PLACEHOLDERS)


def distinct_among_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in rows missing a given column, to show if only a few forces or locations are affected."""
    accidents = read_table(spark, data_dir, "accidents")
    missing_flags = missing.missing_flags(
        accidents, COLUMNS_WITH_MISSING_VALUES, PLACEHOLDERS
    )
    counts = distinct_in_subsets(accidents, accidents.drop(KEY).columns, missing_flags)
    return counts.withColumnsRenamed(
        {"subset_name": "missing_column", "subset_rows": "missing_rows"}
    )


def fill_rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crosstabs that justify the imputation rules and show which placeholders are real categories."""
    counts = two_way_counts(read_table(spark, data_dir, "accidents"), EVIDENCE_PAIRS)
    return counts.withColumnRenamed("rows", "accidents")


def missing_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing rates by police force, police attendance and road type."""
    counts = missing.counts_by_category(
        read_table(spark, data_dir, "accidents"), GROUP_PAIRS, PLACEHOLDERS
    )
    group_rows = col("missing_rows") + col("present_rows")
    return counts.select(
        "missing_column",
        col("other_column").alias("group_column"),
        col("category").alias("group_value"),
        group_rows.alias("group_rows"),
        "missing_rows",
        percent("missing_rows", group_rows).alias("missing_percent"),
    )


def districts_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with missing area codes, flagging those with no code to impute from."""
    district = "local_authority_district"
    counts = missing.counts_by_category(
        read_table(spark, data_dir, "accidents"), [(AREA, district)], PLACEHOLDERS
    )
    return counts.where("missing_rows > 0").selectExpr(
        f"category as {district}",
        "missing_rows",
        "present_rows as available_rows",
        "present_rows = 0 as nothing_available",
    )


def missing_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an explanatory column's distribution where a value is missing, where it is present, and overall."""
    return missing.distribution_shift(
        read_table(spark, data_dir, "accidents"), SHIFT_PAIRS, PLACEHOLDERS
    )


def missingness_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of whether missingness in road type or second road number depends on other columns."""
    tests = missing.independence_tests(
        read_table(spark, data_dir, "accidents"), TESTED_PAIRS, PLACEHOLDERS
    )
    return tests.withColumn("is_dependent", col("p_value") < SIGNIFICANCE_LEVEL)


def placeholders_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise missing values so that null means unknown and '-1' means no second road."""
    accidents = missing.missing_to_null(
        read_table(spark, data_dir, "accidents"), PLACEHOLDERS
    )
    return accidents.fillna({"second_road_number": NO_SECOND_ROAD})


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accidents with missing values, giving a complete-case table to compare with the imputed one."""
    accidents = read_table(spark, data_dir, "accidents")
    return missing.complete_rows(accidents, PLACEHOLDERS, exempt=["second_road_number"])
