"""Checks on the loaded star schema: SCD Type 2 consistency, fact uniqueness and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.history import HistoryLayout
from tillhouse.operators.records import union_all


def check_star_schema(
    histories: Sequence[tuple[DataFrame, HistoryLayout]],
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return one row per check with its ``findings`` count, summed across dimensions, and whether it ``passed``."""
    results = [
        result
        for history, spec in histories
        for result in _check_history(history, spec)
    ]
    results.append(
        _count_findings(
            payments.groupBy("payment_id").count(),
            payment_loaded_twice=_count_duplicate_keys("count"),
        )
    )
    results.append(_check_order_ids(orders, items, payments))
    return (
        union_all(results)
        .groupBy("check_name")
        .agg(F.sum("findings").alias("findings"))
        .withColumn("passed", col("findings") == 0)
    )


def _check_history(history: DataFrame, spec: HistoryLayout) -> list[DataFrame]:
    per_id = history.groupBy(spec.id_column).agg(
        count_if(spec.active_flag).alias("active"),
        count_if(col(spec.valid_from) == col(spec.valid_to)).alias("zero_length"),
    )
    not_one_active = count_if(col("active") != 1)
    return [
        _count_findings(
            per_id,
            not_one_active=not_one_active,
            zero_length_version=sum_or_zero("zero_length"),
        ),
        _count_findings(
            history.groupBy(spec.key).count(),
            repeated_key=_count_duplicate_keys("count"),
        ),
    ]


def _check_order_ids(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Check for duplicate orders and orphan rows across the three fact tables, using one shuffle instead of three joins."""
    facts = {"orders": orders, "items": items, "payments": payments}
    per_order = (
        union_all(
            df.select("order_id", lit(name).alias("fact")) for name, df in facts.items()
        )
        .groupBy("order_id")
        .agg(*[count_if(col("fact") == name).alias(name) for name in facts])
    )
    is_orphan = (col("orders") == 0) | col("order_id").isNull()
    return _count_findings(
        per_order,
        order_loaded_twice=_count_duplicate_keys("orders"),
        order_without_item=count_if(~is_orphan & (col("items") == 0)),
        item_without_order=sum_or_zero(when(is_orphan, col("items"))),
        payment_without_order=sum_or_zero(when(is_orphan, col("payments"))),
    )


def _count_duplicate_keys(count_column: str) -> Column:
    return count_if(col(count_column) > 1)


def _count_findings(df: DataFrame, **checks: Column) -> DataFrame:
    counts = df.agg(*[count_expr.alias(name) for name, count_expr in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "findings")
