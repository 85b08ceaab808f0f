"""Shared SparkSession and dataset fixtures."""

import os

import pytest

from tests.odd_shop import generate_edge_case_records, generate_edge_case_uploads
from tests.small_shop import build_sample_records
from tests.support import write_raw_zone
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, so favour fast JIT compilation and retain little UI history.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_values = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_raw_zone(
        tmp_path_factory.mktemp("odd_shop"),
        uploads=generate_edge_case_uploads(),
        **generate_edge_case_records()
    )


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    return write_raw_zone(
        tmp_path_factory.mktemp("small_shop"), **build_sample_records()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_raw_zone(tmp_path_factory.mktemp("empty_shop"))
