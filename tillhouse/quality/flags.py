"""Reports on the derived measures and data quality flags added during cleaning, including flag rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tillhouse.cleaning.products import DIMENSION_COLUMNS
from tillhouse.defaults import REPORTING_DATE
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.records import union_all
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)

CATALOG_FLAGS = (
    "low_rating_flag",
    "low_stock_flag",
    "old_product_flag",
    "status_inconsistency_flag",
)
PAYMENT_OUTCOMES = (
    "is_successful_payment",
    "is_failed_payment",
    "is_pending_payment",
    "has_chargeback",
)

QUALITY_FLAGS = {
    CUSTOMERS: ("inactive_customer",),
    PRODUCTS: ("invalid_dimensions_flag", *CATALOG_FLAGS),
    ORDERS: (
        "high_discount_flag",
        "missing_fulfillment_flag",
        "missing_delivery_flag",
        "long_fulfillment_flag",
        "long_delivery_flag",
        "cancelled_with_shipping_flag",
        "status_inconsistency_flag",
    ),
    PAYMENTS: (
        "missing_payment_date_flag",
        "missing_chargeback_date_flag",
        "long_chargeback_time_flag",
        "negative_net_amount_flag",
        "status_inconsistency_flag",
    ),
}


def compute_flag_rates(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the count and share of an entity's cleaned records with each flag set, by ``landed_at`` month."""
    flag_cols = QUALITY_FLAGS[entity]
    return (
        records_df.groupBy(month_start("landed_at").alias("landed_month"))
        .agg(
            count("*").alias("record_count"),
            *[count_if(name).alias(name) for name in flag_cols],
        )
        .unpivot(
            ["landed_month", "record_count"],
            list(flag_cols),
            "flag_name",
            "flagged_count",
        )
        .select(
            lit(entity.name).alias("entity"),
            "flag_name",
            "landed_month",
            "record_count",
            "flagged_count",
            safe_divide("flagged_count", "record_count").alias("flagged_share"),
        )
    )


def quality_flag_summary(
    spark: SparkSession, location: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return the monthly rate of every quality flag, to help detect degrading source data."""
    shop = open_shop(spark, location, today)
    return union_all(
        compute_flag_rates(shop.records(entity), entity) for entity in ENTITIES
    )


def product_package_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return each product record's package dimensions, volume, weight category and invalid dimensions flag."""
    measure_cols = (
        *DIMENSION_COLUMNS,
        "volume_cm3",
        "dimensions_ratio",
        "invalid_dimensions_flag",
        "weight",
        "weight_category",
    )
    return (
        open_shop(spark, location)
        .records(PRODUCTS)
        .select("product_uuid", "product_id", *measure_cols)
    )


def product_catalog_flags(
    spark: SparkSession, location: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return each product record's validated rating and flags for low rating, low stock, age and inconsistent status."""
    products_df = open_shop(spark, location, today).records(PRODUCTS)
    return products_df.select(
        "product_uuid", "product_id", "product_rating", *CATALOG_FLAGS
    )


def order_quality_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each order record's flags for high discount, missing or slow fulfillment, and inconsistent status."""
    return (
        open_shop(spark, location)
        .records(ORDERS)
        .select("order_uuid", "order_id", *QUALITY_FLAGS[ORDERS])
    )


def payment_quality_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each payment record's outcome and quality flags, e.g. missing dates, slow chargeback, inconsistent status."""
    payments_df = open_shop(spark, location).records(PAYMENTS)
    return payments_df.select(
        "payment_uuid", "payment_id", *PAYMENT_OUTCOMES, *QUALITY_FLAGS[PAYMENTS]
    )
