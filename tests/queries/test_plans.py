"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from kerbstone.plans import imputation, missing_data
from kerbstone.sources.tables import read_table
from tests.support.compare import get_physical_plan


def physical_operators(df):
    return set(re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        imputation.impute_area_by_grid,
    ],
)
def test_row_level_queries_avoid_shuffles_sorts_and_python_udfs(spark, sample, query):
    allowed = {
        "Scan",
        "Filter",
        "Project",
        "Union",
        "Coalesce",
        "BroadcastExchange",
        "BroadcastHashJoin",
    }
    assert (
        physical_operators(query(spark, sample))
        - {"AdaptiveSparkPlan", "ColumnarToRow"}
        <= allowed
    )


@pytest.mark.parametrize(
    "query",
    [
        missing_data.conditional_missing_rates,
        missing_data.missing_rate_by_group,
        missing_data.missing_rates,
    ],
)
def test_multi_column_queries_use_single_scan(spark, sample, query):
    assert get_physical_plan(query(spark, sample)).count("ReadSchema") == 1
