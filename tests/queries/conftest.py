import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from kerbstone.operators.execution import checkpoint


class QueryResult(NamedTuple):
    frame: DataFrame
    output_dir: str


@pytest.fixture(scope="session")
def outcomes(
    spark, sample, awkward, blank, empty, tmp_path_factory
) -> Callable[[Callable], dict[str, Future]]:
    """Return a function that runs a query once per test dataset and caches the futures.

    The runs are concurrent because a single run on tables this small leaves cores idle.
    """

    def run_query(query: Callable, data_dir: str, output_dir: str) -> QueryResult:
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(query).parameters
            else {}
        )
        return QueryResult(checkpoint(query(spark, data_dir, **options)), output_dir)

    @cache
    def run_on_all_datasets(query: Callable) -> dict[str, Future]:
        with ThreadPoolExecutor() as pool:
            return {
                data_dir: pool.submit(
                    run_query, query, data_dir, str(tmp_path_factory.mktemp("output"))
                )
                for data_dir in (sample, awkward, blank, empty)
            }

    return run_on_all_datasets


@pytest.fixture
def run(outcomes, data_dir) -> Callable[[Callable], QueryResult]:
    """Return a function that gets a query's result and output directory for the test's ``data_dir``."""
    return lambda query: outcomes(query)[data_dir].result()
