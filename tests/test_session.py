"""Tests for session configuration, the shared directory and concurrent jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillhouse.session import (
    checkpoint,
    configure_session,
    run_concurrently,
    scratch_scope,
    scratch_table,
    get_shared_dir,
)


def test_configure_session_sets_utc_and_preserves_existing_tuning(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set(skew_factor_key, "9")
    configure_session(session)
    assert (
        session.conf.get("spark.sql.session.timeZone"),
        session.conf.get(skew_factor_key),
    ) == ("UTC", "9")
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_intermediate_data_is_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(shared_dir) in path for path in scratch_table(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert str(shared_dir) in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_cleans_up_tables_created_by_concurrent_jobs(spark):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, [lambda: scratch_table(spark.range(3))])
        assert df.count() == 3 and set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
