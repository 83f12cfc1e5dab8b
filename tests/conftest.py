import os
import random
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from wardline.ml.registry import Registry
from wardline.rules.rulebook import load_rules
from wardline.session import build_session, temporarily

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A half-hour offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rules():
    return load_rules()


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path / "models"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(temporarily(spark, overrides))


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins so small data is planned like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
