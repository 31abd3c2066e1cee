import os
import time
from pathlib import Path

import pytest

from hirefunnel.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with non-UTC host and session time zones to expose time zone dependencies."""
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    tmp_dir = tmp_path_factory.mktemp("spark")
    derby_log_option = f"-Dderby.stream.error.file={tmp_dir}/derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {derby_log_option}",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            CHECKPOINT_DIR_KEY: f"{tmp_dir}/shared",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def static_shuffles(spark):
    """Disable automatic broadcast joins and adaptive query execution for the duration of the test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
