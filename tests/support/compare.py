"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return explain_output.getvalue()


def list_files_with_mtime(folder: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every file under ``folder``."""
    return {
        (path, path.stat().st_mtime_ns) for path in folder.rglob("*") if path.is_file()
    }


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"create view {table_path.stem} as from '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_tables_equal(df.toArrow(), run_duckdb_query(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def assert_rows_equal(
    actual: Iterable[Mapping], expected: Iterable[Mapping], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(found, wanted) are {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def _sort_key(row: Mapping) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so that floating-point error rarely affects row order."""
    values = [row[name] for name in sorted(row)]
    floats = [f"{value + 0.0:.6g}" for value in values if isinstance(value, float)]
    return [repr(value) for value in values if not isinstance(value, float)], floats
