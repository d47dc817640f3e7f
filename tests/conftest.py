import os
from pathlib import Path

import pytest

from meterhouse.operators.joins import BROADCAST_LIMIT_SETTING
from meterhouse.operators.numbering import ROWS_PER_TASK_SETTING
from meterhouse.session import build_session
from meterhouse.sources.warehouse import Warehouse
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Checksum files, file listing jobs and plan descriptions dominate the runtime on tiny local tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def make_warehouse(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from small default dimensions and rows keyed by table name."""

    def build_warehouse(**rows_by_table):
        return Warehouse(
            spark, write_tables(tmp_path_factory.mktemp("warehouse"), **rows_by_table)
        )

    return build_warehouse


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast joins and lower the rows-per-task limit to exercise the code paths for large datasets."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK_SETTING: "5",
    }
    with settings(spark, overrides):
        yield
