"""Read raw records as streams, and replay the raw zone's history through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, width_bucket
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import configure_session, run_concurrently, create_scratch_dir
from tillhouse.sources.entities import Entity
from tillhouse.sources.raw import RawZone, build_raw_schema
from tillhouse.sources.storage import HadoopPath

NUM_REPLAY_BATCHES = 3


def read_raw_stream(spark: SparkSession, entity: Entity, input_dir: str) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive anywhere under ``input_dir``, such as ingestion output."""
    configure_session(spark)
    return (
        spark.readStream.schema(build_raw_schema(entity))
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )


def replay(
    raw_zone: RawZone,
    entities: Sequence[Entity],
    job: Callable[..., DataStreamWriter],
    fields: Collection[str] = (),
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay all raw rows, unchanged and in landing order, through ``job``, which takes one stream per entity.

    Each entity's history is split into batches that cover equal intervals of landing time. The job runs to completion
    once per batch, so every run after the first resumes from the checkpoint, as a nightly stream would.
    If the job reads only a few columns, pass them as ``fields`` to avoid copying the rest.
    """
    spark = raw_zone.spark
    replay_dir = HadoopPath(spark, create_scratch_dir(spark, "replay"))
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"

    def prepare_stream(entity: Entity) -> DataFrame:
        unused_columns = [
            name for name in entity.schema.names if fields and name not in fields
        ]
        _write_replay_batches(
            raw_zone.read(entity).drop(*unused_columns),
            f"{staging_dir}/{entity.name}",
            num_batches,
        )
        (input_dir / entity.name).make()
        return read_raw_stream(spark, entity, f"{input_dir}/{entity.name}")

    streams = run_concurrently(
        spark, [partial(prepare_stream, entity) for entity in entities]
    )
    for batch_number in range(1, num_batches + 1):
        for entity in entities:
            batch_dir = staging_dir / entity.name / f"delivery={batch_number}"
            if batch_dir.exists():
                batch_dir.move_to(input_dir / entity.name / str(batch_number))
        job(*streams).trigger(availableNow=True).start().awaitTermination()


def _write_replay_batches(df: DataFrame, output_dir: str, num_batches: int) -> None:
    landed_seconds = unix_seconds(col("landed_at").cast("timestamp"))
    min_seconds, max_seconds = df.agg(
        F.min(landed_seconds), F.max(landed_seconds)
    ).first()
    if min_seconds is None:
        # An empty file still triggers a micro-batch, which lets the job create its tables.
        df.write.parquet(f"{output_dir}/delivery=1")
        return
    batch_number = width_bucket(
        landed_seconds, lit(min_seconds), lit(max_seconds + 1), num_batches
    )
    df.withColumn("delivery", batch_number).write.partitionBy("delivery").parquet(
        output_dir
    )
