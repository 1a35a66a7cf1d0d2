"""Shared fixtures for Spark sessions and input tables."""

import pytest
from pyspark.sql import SparkSession

from areajoin.plans import settings
from areajoin.plans.lineage import CHECKPOINT_DIR
from areajoin.session import session_builder
from tests.comparing import ExpectedResults, data_folder
from tests.town import build_town, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # The data spans the start of DST in this time zone, which must not shift any stored wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*, 2]").config(map=options).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with broadcasts disabled and few rows per task, so small inputs exercise the large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.BROADCAST_BYTES, 0)
    session.conf.set(settings.ROWS_PER_TASK, 40)
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def town(tmp_path_factory) -> ExpectedResults:
    """A small set of input tables covering many edge cases."""
    return ExpectedResults(write_tables(tmp_path_factory.mktemp("town"), build_town()))


@pytest.fixture(scope="session")
def cities() -> ExpectedResults:
    """The full dataset at its smallest scale factor."""
    return ExpectedResults(data_folder("sf0.001"))


@pytest.fixture(params=["town", "cities"])
def tables(request) -> ExpectedResults:
    return request.getfixturevalue(request.param)
