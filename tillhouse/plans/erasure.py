"""Erase the PII of closed, inactive accounts from the clean zone and the star schema.

All rows, keys and amounts are preserved. Only files that still contain such PII are rewritten, so a rerun writes
nothing. The old files are moved to each table's ``_replaced`` folder and are only deleted when it is expired.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.defaults import REPORTING_DATE
from tillhouse.operators.records import union_all
from tillhouse.plans.first_loads import first_load
from tillhouse.plans.shop import WarehouseShop
from tillhouse.plans.star import DIM_CUSTOMERS, FACT_ORDERS, FACT_PAYMENTS
from tillhouse.plans.warehouse import Warehouse, WarehouseTable
from tillhouse.session import run_concurrently, scratch_table
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, Entity
from tillhouse.sources.places import ROW_LOCATOR_COLUMNS, RowSelection, with_row_locator

# PII fields per entity. The primary contact field must come first.
PII_FIELDS = {
    CUSTOMERS: (
        *(
            "email",
            "phone",
            "phone_clean",
            "first_name",
            "last_name",
            "name",
            "date_of_birth",
        ),
        *("address", "postal_code", "full_address", "row_hash"),
    ),
    ORDERS: ("delivery_address", "delivery_postal_code"),
    PAYMENTS: ("ip_address", "user_agent"),
}
CURATED_TABLE_BY_ENTITY = {
    CUSTOMERS: DIM_CUSTOMERS,
    ORDERS: FACT_ORDERS,
    PAYMENTS: FACT_PAYMENTS,
}

# Struct column in the clean payments table whose fields are flattened into columns in the fact table.
_METADATA_STRUCT_COLUMN = "payment_metadata"


def find_closed_accounts(warehouse: Warehouse, today: date) -> DataFrame:
    """Return the customers whose latest record shows a closed account that has been inactive for over a year."""
    latest_df = WarehouseShop(warehouse, today).latest(CUSTOMERS)
    return latest_df.filter("NOT is_active AND inactive_customer").select(
        "customer_id", lit(True).alias("erased")
    )


def erase_accounts(warehouse: Warehouse, today: date) -> DataFrame:
    """Null out the PII in all stored rows of the accounts from :func:`find_closed_accounts` and return the accounts."""
    accounts_df = scratch_table(find_closed_accounts(warehouse, today))

    def erase_pii(table_spec: WarehouseTable, entity: Entity) -> None:
        table = warehouse.open(table_spec)
        has_pii = _count_pii_values(table.read(), entity) > 0
        affected_files, affected_df = table.files_holding(
            accounts_df.select("customer_id"), within=has_pii, with_places=True
        )
        redacted_df = _with_erasure_flag(affected_df, accounts_df)
        for field_name in PII_FIELDS[entity]:
            redacted_value = when(
                ~col("erased"), _resolve_field(affected_df, field_name)
            )
            if field_name in affected_df.columns:
                redacted_df = redacted_df.withColumn(field_name, redacted_value)
            else:
                redacted_df = redacted_df.withColumn(
                    _METADATA_STRUCT_COLUMN,
                    col(_METADATA_STRUCT_COLUMN).withField(field_name, redacted_value),
                )
        table.append(redacted_df.drop("erased"), replacing=affected_files, gather=False)

    jobs = [
        partial(erase_pii, table_spec, entity)
        for entity, curated in CURATED_TABLE_BY_ENTITY.items()
        for table_spec in (entity, curated)
    ]
    run_concurrently(warehouse.spark, jobs)
    return accounts_df


def erase_closed_accounts(
    spark: SparkSession, raw_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run the erasure in a scratch warehouse and report the PII remaining in each row of the six tables with PII."""
    warehouse = first_load(
        spark, raw_dir, *CURATED_TABLE_BY_ENTITY.values(), today=today
    )
    accounts_df = erase_accounts(warehouse, today)

    def report_remaining_pii(table_spec: WarehouseTable, entity: Entity) -> DataFrame:
        df = warehouse.read(table_spec)
        is_clean_table = table_spec is entity
        return _with_erasure_flag(with_row_locator(df), accounts_df).select(
            lit(
                f"clean_{entity.name}" if is_clean_table else table_spec.table_name
            ).alias("table_name"),
            col(entity.uuid).alias("record_uuid"),
            "customer_id",
            "erased",
            _count_pii_values(df, entity).alias("personal_values"),
            _resolve_field(df, PII_FIELDS[entity][0]).alias("contact"),
            (lit(None) if is_clean_table else col("sk_customer"))
            .cast("bigint")
            .alias("sk_customer"),
            col(entity.amount).cast("decimal(12,2)").alias("amount"),
        )

    jobs = [
        partial(report_remaining_pii, table_spec, entity)
        for entity, curated in CURATED_TABLE_BY_ENTITY.items()
        for table_spec in (entity, curated)
    ]
    return union_all(run_concurrently(spark, jobs))


def _with_erasure_flag(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Flag the rows that belong to the given accounts. Uses row locators to shuffle customer ids instead of full rows."""
    return (
        RowSelection(df.join(accounts_df, "customer_id", "left_semi"))
        .flag(df, "erased")
        .drop(*ROW_LOCATOR_COLUMNS)
    )


def _resolve_field(df: DataFrame, field_name: str) -> Column:
    return (
        col(field_name)
        if field_name in df.columns
        else col(_METADATA_STRUCT_COLUMN)[field_name]
    )


def _count_pii_values(df: DataFrame, entity: Entity) -> Column:
    return reduce(
        add,
        (
            _resolve_field(df, field_name).isNotNull().cast("int")
            for field_name in PII_FIELDS[entity]
        ),
    )
