import gzip
import math
from itertools import product
from pathlib import Path

import pytest

from kerbstone.operators.execution import create_local_dataframe
from kerbstone.schemas import ACCIDENTS
from kerbstone.sources.files import (
    csv_writer,
    is_parquet,
    parquet_writer,
    read_parquet,
    read_saved_csv,
)
from kerbstone.sources.tables import read_accidents
from kerbstone.sources.versions import publish, are_published_together
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.made_up import EDGE_CASE_STRINGS, make_accident, to_csv_line
from tests.support.settings import override_spark_conf

MOOD_HEADER = (
    "The IMD 2010 Underlying Indicators;Health;Mood and anxiety disorders indicator"
)


def write_text_file(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.write_bytes(text.encode(encoding))
    return str(path)


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_round_trip_is_lossless(spark, tmp_path, compression):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        "x" * 100_000,
        *map("".join, product('a",\\\r\n\t\0#', repeat=3)),
    ]
    numbers = [0.1, 1 / 3, 5e-324, math.nan, -math.inf, None]
    source_df = create_local_dataframe(
        spark,
        [(text, number) for text in texts for number in numbers],
        "text string, number double",
    )
    publish(spark, {str(tmp_path): csv_writer(source_df, compression)})
    assert_rows_equal(
        collect_rows(read_saved_csv(spark, str(tmp_path), source_df.schema)),
        collect_rows(source_df),
        tolerance=0,
    )


def test_csv_without_embedded_newlines_is_splittable(spark, tmp_path):
    texts = [None, "", *map("".join, product('a",\\ \t\0#', repeat=3))]
    source_df = create_local_dataframe(
        spark, [(text, text) for text in texts], "one string, other string"
    ).coalesce(1)
    publish(spark, {str(tmp_path): csv_writer(source_df)})
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_saved_csv(spark, str(tmp_path), source_df.schema)
        assert loaded_df.rdd.getNumPartitions() > 3
        assert_rows_equal(collect_rows(loaded_df), collect_rows(source_df))


# Each case deliberately corrupts a valid CSV line.
@pytest.mark.parametrize(
    "old, new",
    [
        pytest.param("Northmoor", "North, East", id="long"),
        pytest.param(",E00", "", id="short"),
        pytest.param("201100001,", ",", id="no key"),
        pytest.param(",30,", ",30.9,", id="fraction"),
        pytest.param("52.5", "N", id="text for a number"),
        pytest.param("Ashby,", '"A"y,', id="broken quoting"),
    ],
)
def test_read_accidents_fails_on_malformed_csv_line(spark, tmp_path, old, new):
    header = to_csv_line([*ACCIDENTS.names, "note"])
    line = to_csv_line([*map(make_accident(1).get, ACCIDENTS.names), "x"])
    valid_df = read_accidents(
        spark,
        write_text_file(
            tmp_path / "sound.csv", f"{header}\n{line.replace(',30,', ',30.0,')}"
        ),
    )
    assert valid_df.first().asDict() == make_accident(1)
    with pytest.raises(Exception, match="FAILED_READ_FILE|USER_RAISED"):
        read_accidents(
            spark,
            write_text_file(
                tmp_path / "corrupt.csv", f"{header}\n{line.replace(old, new)}"
            ),
        ).collect()


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    publish(spark, {str(tmp_path): parquet_writer(spark.range(3))})
    publish(
        spark,
        {
            str(tmp_path): parquet_writer(
                read_parquet(spark, str(tmp_path)).where("id > 0")
            )
        },
    )
    assert sorted(read_parquet(spark, str(tmp_path)).collect()) == [(1,), (2,)]


def test_are_published_together_requires_same_publish_call(spark, tmp_path):
    first_path = f"{tmp_path}/first"
    second_path = f"{tmp_path}/second"
    writer = parquet_writer(spark.range(1))
    publish(spark, {first_path: writer})
    assert not are_published_together(spark, first_path, second_path)
    publish(spark, {second_path: writer})
    assert not are_published_together(spark, first_path, second_path)
    publish(spark, {first_path: writer, second_path: parquet_writer(spark.range(1))})
    assert are_published_together(spark, first_path, second_path)


def test_read_fails_without_committed_version(spark, tmp_path):
    (tmp_path / "v00000001-abc").mkdir()
    with pytest.raises(FileNotFoundError, match="No write"):
        read_parquet(spark, str(tmp_path))


def test_detects_parquet_in_partition_directories(spark, tmp_path):
    spark.range(2).selectExpr("id", "2011 as year").write.partitionBy("year").parquet(
        f"{tmp_path}/years"
    )
    for hidden_dir in ("_log", ".staging"):
        (tmp_path / "years" / hidden_dir).mkdir()
        write_text_file(tmp_path / "years" / hidden_dir / "0", "bookkeeping")
    assert is_parquet(spark, f"{tmp_path}/years")
    assert not is_parquet(spark, write_text_file(tmp_path / "plain.csv", "a\n1\n"))
