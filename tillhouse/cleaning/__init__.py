"""Cleaning rules that cast, normalize and flag raw rows. Rows with invalid values are never dropped.

Each entity's rules are applied as a sequence of ``withColumns`` stages. Every stage reads the previous stage's output,
so a value can be flagged before it is nulled out. The rules require no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.cleaning.customers import clean_customer_rows, customer_ages
from tillhouse.cleaning.orders import clean_order_rows, order_ages
from tillhouse.cleaning.payments import clean_payment_rows
from tillhouse.cleaning.products import clean_product_rows, product_ages
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity

_CLEANERS = {
    CUSTOMERS: clean_customer_rows,
    PRODUCTS: clean_product_rows,
    ORDERS: clean_order_rows,
    PAYMENTS: lambda raw_df, today: clean_payment_rows(raw_df),
}
_AGE_COLUMN_BUILDERS = {
    CUSTOMERS: customer_ages,
    PRODUCTS: product_ages,
    ORDERS: order_ages,
}


def clean_rows(raw_df: DataFrame, entity: Entity, today: date) -> DataFrame:
    """Apply an entity's cleaning rules to its raw rows."""
    return _CLEANERS[entity](raw_df, today)


def refresh_age_columns(clean_df: DataFrame, entity: Entity, today: date) -> DataFrame:
    """Recompute the age columns and dependent flags of previously cleaned rows as of ``today``."""
    return (
        clean_df.withColumns(_AGE_COLUMN_BUILDERS[entity](today))
        if entity in _AGE_COLUMN_BUILDERS
        else clean_df
    )
