"""Export job that writes raw records as batch files for partners and downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from tillhouse.functions.text import null_if_empty, single_line
from tillhouse.operators.records import deduplicate_records, union_all
from tillhouse.session import checkpoint, run_concurrently, create_scratch_dir
from tillhouse.sources.batches import (
    FORMAT_OPTIONS,
    RECORDS_PER_FILE,
    get_format_options,
    read_batches,
    write_batches,
)
from tillhouse.sources.entities import CUSTOMERS, Entity
from tillhouse.sources.raw import RawZone, build_raw_schema

ADDRESS_COLUMNS = ("address", "delivery_address")


def export_records(
    raw_df: DataFrame,
    entity: Entity,
    target: str,
    formats: Sequence[str] = tuple(FORMAT_OPTIONS),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Deduplicate the records and write them to ``<target>/<format>``.

    Addresses are collapsed to one line, and empty strings become null because CSV cannot distinguish the two. CSV
    has no nested types either, so it gets order items and payment metadata as JSON strings. Nothing else is changed.
    """
    for file_format in formats:
        get_format_options(file_format)
    string_columns = [
        name for name, data_type in raw_df.dtypes if data_type == "string"
    ]
    nested_columns = [
        name
        for name, data_type in raw_df.dtypes
        if data_type.startswith(("array", "struct"))
    ]
    records_df = deduplicate_records(raw_df, entity.uuid).withColumns(
        {
            name: null_if_empty(single_line(name) if name in ADDRESS_COLUMNS else name)
            for name in string_columns
        }
    )
    if len(formats) > 1:
        records_df = checkpoint(records_df)

    def write_format(file_format: str) -> None:
        output_df = records_df.withColumns(
            {name: to_json(name) for name in nested_columns if file_format == "csv"}
        )
        write_batches(
            output_df, f"{target}/{file_format}", file_format, records_per_file
        )

    run_concurrently(
        raw_df.sparkSession,
        [partial(write_format, file_format) for file_format in formats],
    )


def export_customer_batches(
    spark: SparkSession, raw_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Export the customer records in every format and read them back, to show that each format round-trips."""
    target = create_scratch_dir(spark, "export")
    export_records(
        RawZone(spark, raw_dir).read(CUSTOMERS),
        CUSTOMERS,
        target,
        records_per_file=records_per_file,
    )
    columns = """
        customer_uuid customer_id first_name last_name email address postal_code total_spent is_active created_at
    """
    return union_all(
        read_batches(
            spark, f"{target}/{file_format}", file_format, build_raw_schema(CUSTOMERS)
        ).select(lit(file_format).alias("file_format"), *columns.split())
        for file_format in FORMAT_OPTIONS
    )
