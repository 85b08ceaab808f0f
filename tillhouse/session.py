"""Spark session setup, shared scratch storage for intermediate data, and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import HadoopPath

Result = TypeVar("Result")

# Defaults applied to any session passed to the library, unless the caller has already set them.
QUERY_SETTINGS = {
    # Adaptive execution splits skewed join partitions. By default it only does so at five times the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load writes one file per month. Coalescing to a single task would write them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A load sorts each input split by partition, and records take over ten times their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A load writes one file per task and month. At the default 4 MB open cost, they are read by many nearly empty
    # tasks, whose shuffle blocks get smaller and compress worse as the table grows.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96, this type has Parquet statistics, so a high-water mark filter can skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key, as schema-based parsing does.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With thousands of partitions, shuffle block sizes are averaged unless they are skewed by this factor.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column operation costs more than planning a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has several hundred distinct stages, which every micro-batch repeats. Cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_current_scratch_dir: ContextVar[HadoopPath | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's settings. Master and resources normally come from spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Set the session time zone and apply the default query settings. Every reader calls this.

    The time zone is always UTC: source timestamps are naive, and daylight saving time would shift some of them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset and get a folder that ends with it instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = f"{tempfile.gettempdir()}/tillhouse-{uuid.uuid4().hex}"
        HadoopPath(spark, shared_dir).make_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new path under the shared directory, deleted when the application or :func:`scratch_scope` exits."""
    dir_name = f"{prefix}_{uuid.uuid4().hex}"
    scope_dir = _current_scratch_dir.get()
    if scope_dir:
        return str(scope_dir / dir_name)
    scratch_dir = HadoopPath(spark, get_shared_dir(spark)) / dir_name
    scratch_dir.make_temporary()
    return str(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the ``with`` block on exit, so long-running jobs don't accumulate them."""
    with HadoopPath(spark, get_shared_dir(spark)).work_folder() as scope_dir:
        token = _current_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet, for column pruning and accurate size estimates."""
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently on the cluster. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
