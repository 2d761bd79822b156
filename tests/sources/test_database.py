import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriterV2

from kerbstone.operators.execution import create_local_dataframe
from kerbstone.sources.database import (
    DATABASE_SETTINGS_PREFIX,
    get_configured_database,
    embedded_database,
    sanitize_column_names,
)
from tests.support.settings import override_spark_conf


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_load_round_trips_values_and_skips_existing_table(spark, database):
    rows = [
        (1, "Dŵr 🚗 ", 0.1),
        (1, "Dŵr 🚗 ", 0.1),
        (None, "", None),
        (9, None, math.nan),
    ]
    assert database.load_if_absent(
        create_local_dataframe(spark, rows, "n int, `a + b` string, x double"), "Roads"
    )
    assert not database.load_if_absent(spark.range(5), "roads")
    assert sorted(database.read("roads", split_by="n").collect(), key=repr) == [
        *rows[:2],
        (9, None, None),
        rows[2],
    ]


def test_interrupted_load_can_be_retried(spark, database):
    df = spark.range(0, 100, numPartitions=4)
    with pytest.raises(Exception, match="stopped"):
        database.load_if_absent(
            df.selectExpr("if(id < 99, id, raise_error('stopped')) as id"), "numbers"
        )
    assert database.tables() == {}
    assert database.load_if_absent(df, "numbers")
    assert database.read("numbers").count() == 100


@pytest.mark.parametrize(
    "commits",
    [0, 1, 2],
    ids=["refused", "committed but reported lost", "committed twice"],
)
def test_load_retries_only_missing_or_duplicated_batch(
    spark, database, monkeypatch, commits
):
    original_append = DataFrameWriterV2.append
    attempts = []

    def flaky_append(writer):
        attempts.append(first_id := writer._df.first().id)
        inject_fault = first_id == 4 and attempts.count(4) == 1
        for _ in range(commits if inject_fault else 1):
            original_append(writer)
        if inject_fault and commits < 2:
            raise PySparkException("connection lost")

    monkeypatch.setattr(DataFrameWriterV2, "append", flaky_append)
    monkeypatch.setattr(database, "_slice_rows", 4)
    assert database.load_if_absent(spark.range(0, 10, numPartitions=1), "numbers")
    assert sorted(attempts) == ([0, 4, 8] if commits == 1 else [0, 4, 4, 8])
    assert list(database.tables()) == ["numbers"]
    assert sorted(database.read("numbers").collect()) == [
        (number,) for number in range(10)
    ]


def test_sanitized_column_names_are_unique_and_within_length_limit():
    assert sanitize_column_names(["Wet", "Wet ", "wet", "Fog, a + b"]) == [
        "Wet",
        "Wet_2",
        "wet_3",
        "Fog_ a + b",
    ]
    names = sanitize_column_names(
        [letter * 200 + suffix for letter in ("x", "𝒜") for suffix in "abc"]
    )
    assert len(set(names)) == 6 and max(len(name.encode()) for name in names) == 63


def test_load_rejects_invalid_table_name(spark, database):
    with pytest.raises(ValueError, match="plain SQL name"):
        database.load_if_absent(spark.range(1), "a; b")


def test_connection_is_configurable_via_spark_conf(spark, database, tmp_path):
    assert get_configured_database(spark) is None
    settings = {
        "url": f"jdbc:derby:{tmp_path}/configured",
        "create": "true",
        "schema": "APP",
        "connections": "2",
    }
    with override_spark_conf(
        spark,
        {DATABASE_SETTINGS_PREFIX + name: value for name, value in settings.items()},
    ):
        assert get_configured_database(spark).load_if_absent(spark.range(3), "numbers")
        assert get_configured_database(spark).read("numbers").count() == 3
    assert database.tables() == {}
