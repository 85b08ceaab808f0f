"""Named queries that run a table's initial load in a scratch warehouse and return the stored rows.

They use the same jobs as the nightly run to preview the output for a raw zone without touching a production
warehouse. Each returns the table's main columns; the stored tables contain all raw and derived columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import REPORTING_DATE
from tillhouse.plans.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACT_PAYMENTS,
)
from tillhouse.plans.warehouse import Warehouse, WarehouseTable, run_warehouse
from tillhouse.session import create_scratch_dir
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.sources.raw import RawZone


def first_load(
    spark: SparkSession,
    raw_dir: str,
    *tables: WarehouseTable,
    today: date = REPORTING_DATE,
) -> Warehouse:
    """Create a scratch warehouse and load the given tables from all raw rows."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.load(RawZone(spark, raw_dir), today, tables)
    return warehouse


def clean_customers(
    spark: SparkSession, raw_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return deduplicated customer records with normalised contact details, ages, spend metrics and an address hash."""
    columns = """
        customer_uuid customer_id first_name last_name name email email_domain phone_clean city country country_code
        full_address date_of_birth registration_date last_login_date customer_age customer_tenure_days
        days_since_update days_since_last_login inactive_customer total_spent avg_spent_per_order row_hash is_current
        created_at updated_at creation_year creation_month
    """
    return (
        first_load(spark, raw_dir, CUSTOMERS, today=today)
        .read(CUSTOMERS)
        .select(columns.split())
    )


def clean_products(
    spark: SparkSession, raw_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return deduplicated product records with normalised catalogue text, profit, margin and price category."""
    columns = """
        product_uuid product_id product_name brand supplier_name supplier_country category subcategory full_category
        color material description price cost_price profit_per_unit total_profit_potential margin price_category
        inventory_level review_count product_age_days days_since_update created_at last_updated creation_year
        creation_month
    """
    return (
        first_load(spark, raw_dir, PRODUCTS, today=today)
        .read(PRODUCTS)
        .select(columns.split())
    )


def clean_orders(
    spark: SparkSession, raw_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return deduplicated order records with parsed dates, validated amounts and lead times."""
    columns = """
        order_uuid order_id customer_id customer_segment order_status payment_status payment_method shipping_method
        delivery_city delivery_country order_date fulfillment_date delivery_date subtotal discount_percentage
        discount_amount shipping_cost tax_rate tax_amount total_amount item_count items_total order_age_days
        fulfillment_time_days delivery_time_days created_at updated_at order_year order_month
    """
    return (
        first_load(spark, raw_dir, ORDERS, today=today)
        .read(ORDERS)
        .select(columns.split())
    )


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return deduplicated payment records with the payment timestamp, validated amounts and fraud risk level."""
    columns = """
        payment_uuid payment_id order_id customer_id payment_method payment_status payment_gateway customer_segment
        chargeback_reason currency_code payment_reference payment_date chargeback_date payment_timestamp order_amount
        transaction_fee net_amount chargeback_amount transaction_fee_rate fraud_score fraud_risk_level
        chargeback_time_days created_at updated_at payment_year payment_month
    """
    return first_load(spark, raw_dir, PAYMENTS).read(PAYMENTS).select(columns.split())


def curate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the customer dimension: every version with its surrogate key and validity period."""
    columns = """
        sk_customer customer_id customer_uuid name email full_address effective_from effective_to is_active
        source_is_active creation_year creation_month
    """
    return (
        first_load(spark, raw_dir, DIM_CUSTOMERS)
        .read(DIM_CUSTOMERS)
        .select(columns.split())
    )


def curate_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the product dimension: every version with its surrogate key and validity period."""
    columns = """
        sk_product product_id product_uuid product_name category subcategory price cost_price effective_from
        effective_to is_active source_is_active creation_year creation_month
    """
    return (
        first_load(spark, raw_dir, DIM_PRODUCTS)
        .read(DIM_PRODUCTS)
        .select(columns.split())
    )


def curate_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order fact: each order's latest record with its point-in-time customer surrogate key."""
    columns = """
        order_id order_uuid customer_id sk_customer order_date order_status payment_status shipping_method subtotal
        total_amount created_at order_year order_month
    """
    return (
        first_load(spark, raw_dir, FACT_ORDERS)
        .read(FACT_ORDERS)
        .select(columns.split())
    )


def curate_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order item fact: each line of an order's latest record with its point-in-time product surrogate key."""
    columns = """
        order_id line_no customer_id product_id sk_product product_name category subcategory brand unit_price quantity
        discount_percentage line_total created_at order_date order_year order_month
    """
    return (
        first_load(spark, raw_dir, FACT_ORDER_ITEMS)
        .read(FACT_ORDER_ITEMS)
        .select(columns.split())
    )


def curate_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the payment fact: each payment's latest record, flattened, with its point-in-time customer surrogate key."""
    columns = """
        payment_id payment_uuid order_id customer_id sk_customer payment_method payment_status fraud_risk_level
        order_amount net_amount chargeback_amount browser device_type ip_address user_agent payment_timestamp
        payment_hour payment_day_of_week created_at payment_year payment_month
    """
    return (
        first_load(spark, raw_dir, FACT_PAYMENTS)
        .read(FACT_PAYMENTS)
        .select(columns.split())
    )


def warehouse_full_run(
    spark: SparkSession, raw_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run a full load into an empty warehouse and return the control totals of all nine tables."""
    return run_warehouse(
        spark, raw_dir, create_scratch_dir(spark, "warehouse"), today
    ).control_totals()
