"""Validation of uploaded batch files. Each file is validated within a single row, so no shuffle is needed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.functions.convert import flag
from tillhouse.quality.rules import REQUIRED_FIELDS, is_missing
from tillhouse.sources.entities import CUSTOMERS, ENTITIES, PAYMENTS, TEXT, Entity
from tillhouse.sources.uploads import is_number_zero, parse_record

ACCEPTED = "accepted"

NON_NEGATIVE_FIELDS = ("price", "inventory_level", "total_amount", "order_amount")


def with_verdict(files_df: DataFrame) -> DataFrame:
    """Add ``record_count``, ``bad_records`` and ``verdict`` columns to files already split into ``record_texts``.

    The verdict is the first match among ``unreadable``, ``empty``, ``bad_record``, ``double_success`` (two
    successful payments for the same order in the file) and ``accepted``.
    """
    record_results = coalesce(
        *[
            when(col("entity") == entity.name, _validate_records(entity))
            for entity in ENTITIES
        ]
    )
    paid_order_ids = array_compact("_judged.paid_order")
    verdict = (
        when(col("record_count").isNull(), "unreadable")
        .when(col("record_count") == 0, "empty")
        .when(col("bad_records") > 0, "bad_record")
        .when(
            array_size(array_distinct(paid_order_ids)) < array_size(paid_order_ids),
            "double_success",
        )
        .otherwise(ACCEPTED)
    )
    counts = {
        "record_count": array_size("_judged").cast("bigint"),
        "bad_records": array_size(
            F.filter("_judged", lambda result: result["bad"])
        ).cast("bigint"),
    }
    return (
        files_df.withColumn("_judged", record_results)
        .withColumns(counts)
        .withColumn("verdict", verdict)
        .drop("_judged")
    )


def _validate_records(entity: Entity) -> Column:
    """For each record of a file: whether it is ``bad``, and the ``paid_order`` if it is a successful payment."""
    required_fields = REQUIRED_FIELDS[entity]
    string_fields = [
        field for field in required_fields if entity.schema[field].dataType == TEXT
    ]

    def validate_record(record: Column, record_text: Column) -> Column:
        violations = [
            is_missing(record[field], entity, field) for field in required_fields
        ]
        violations += [
            record[field].rlike("^-?0") & is_number_zero(record_text, field)
            for field in string_fields
        ]
        violations += [
            record[field] < 0
            for field in required_fields
            if field in NON_NEGATIVE_FIELDS
        ]
        if entity is CUSTOMERS:
            violations.append(~record["email"].contains("@"))
        paid_order_id = lit(None).cast("bigint")
        if entity is PAYMENTS:
            paid_order_id = when(
                record["payment_status"] == "success", record["order_id"]
            )
        return struct(
            flag(reduce(or_, violations)).alias("bad"),
            paid_order_id.alias("paid_order"),
        )

    return zip_with(
        transform("record_texts", lambda text: parse_record(text, entity)),
        "record_texts",
        validate_record,
    )
