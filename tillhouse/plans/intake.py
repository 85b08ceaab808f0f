"""Ingestion jobs that load uploaded batch files into one typed table per entity and quarantine rejected files.

Files are identified by name, so rerunning a job over the same uploads is idempotent; ``landed`` avoids
reading old uploads at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, lit, when

from tillhouse.functions.convert import null_if_not_finite, parse_time
from tillhouse.operators.merge import insert_new
from tillhouse.operators.records import union_all
from tillhouse.quality.batches import ACCEPTED, with_verdict
from tillhouse.session import run_concurrently, create_scratch_dir, scratch_table
from tillhouse.sources.entities import ENTITIES, ORDERS, PAYMENTS, Entity
from tillhouse.sources.raw import UNBOUNDED_WINDOW, Landed, with_record_identity
from tillhouse.sources.storage import require_distinct_paths
from tillhouse.sources.table import Table, read_table
from tillhouse.sources.uploads import read_uploads, split_uploads, upload_records

QUARANTINE_TABLE = "quarantine"
VERDICTS_TABLE = "verdicts"


def unpack_uploads(
    spark: SparkSession, source: str, target: str, landed: Landed = UNBOUNDED_WINDOW
) -> None:
    """Write the records of all readable uploads to ``<target>/<entity>`` and quarantine the other files."""
    require_distinct_paths(spark, source=source, target=target)
    parsed_df = split_uploads(landed.select(read_uploads(spark, source)))
    files_df = _materialize_parsed_files(
        parsed_df.withColumn("passed", isnotnull("record_texts"))
    )
    _write_outputs(spark, target, _build_outputs(files_df, upload_records))


def admit_uploads(
    spark: SparkSession, source: str, target: str, landed: Landed = UNBOUNDED_WINDOW
) -> None:
    """Build the raw zone ``target`` from the uploads that pass file-level validation, and store each file's verdict."""
    require_distinct_paths(spark, source=source, target=target)
    validated_df = with_verdict(
        split_uploads(landed.select(read_uploads(spark, source)))
    )
    files_df = _materialize_parsed_files(
        validated_df.withColumn("passed", col("verdict") == ACCEPTED)
    )
    outputs = _build_outputs(
        files_df,
        lambda accepted_df, entity: with_record_identity(
            upload_records(accepted_df, entity), entity
        ),
    )
    outputs[VERDICTS_TABLE] = files_df.select(
        "object_key", "entity", "record_count", "bad_records", "verdict"
    )
    _write_outputs(spark, target, outputs)


def read_raw_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the key fields and source file of every uploaded record, plus one row per unreadable file."""
    target = create_scratch_dir(spark, "intake")
    unpack_uploads(spark, raw_dir, target)
    records_df = union_all(
        read_table(spark, f"{target}/{entity.name}").select(
            "object_key",
            lit(entity.name).alias("entity"),
            lit(True).alias("readable"),
            col(entity.id).alias("record_id"),
            col(entity.uuid).alias("record_uuid"),
            parse_time("created_at").alias("created_at"),
            null_if_not_finite(entity.amount).alias("amount"),
            (array_size("order_items") if entity is ORDERS else lit(None)).alias(
                "item_count"
            ),
            (
                col("payment_metadata.ip_address") if entity is PAYMENTS else lit(None)
            ).alias("ip_address"),
        )
        for entity in ENTITIES
    )
    unreadable_df = read_table(spark, f"{target}/{QUARANTINE_TABLE}").select(
        "object_key", "entity"
    )
    return records_df.unionByName(
        unreadable_df.withColumn("readable", lit(False)), allowMissingColumns=True
    )


def validate_raw_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each upload's total and bad record counts, and whether it is accepted into the raw zone."""
    target = create_scratch_dir(spark, "intake")
    admit_uploads(spark, raw_dir, target)
    return read_table(spark, f"{target}/{VERDICTS_TABLE}")


def _materialize_parsed_files(files_df: DataFrame) -> DataFrame:
    """Materialise the parsed files for reuse across outputs, keeping the records if ``passed``, else the raw body."""
    passed = col("passed")
    payload_columns = {
        "record_texts": when(passed, col("record_texts")),
        "body": when(~passed, col("body")),
    }
    return scratch_table(files_df.withColumns(payload_columns))


def _build_outputs(
    files_df: DataFrame, extract_records: Callable[[DataFrame, Entity], DataFrame]
) -> dict[str, DataFrame]:
    outputs = {
        entity.name: extract_records(files_df.filter("passed"), entity)
        for entity in ENTITIES
    }
    outputs[QUARANTINE_TABLE] = files_df.filter("NOT passed").drop(
        "passed", "record_texts"
    )
    return outputs


def _write_outputs(
    spark: SparkSession, target: str, outputs: dict[str, DataFrame]
) -> None:
    run_concurrently(
        spark,
        [
            partial(insert_new, Table(spark, f"{target}/{name}"), df, ["object_key"])
            for name, df in outputs.items()
        ],
    )
