import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbstone.operators.execution import SMALL_TABLE_SETTING
from kerbstone.session import build_session
from tests.support import made_up
from tests.support.settings import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("blank"), **made_up.make_null_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "blank", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case, all-null and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Force operators to use the code paths for tables that are too large to broadcast."""
    with override_spark_conf(
        spark, {SMALL_TABLE_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
