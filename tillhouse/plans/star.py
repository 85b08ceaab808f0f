"""Star schema definitions: two SCD Type 2 dimensions and the three fact tables that reference them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, hour, posexplode_outer

from tillhouse.operators.as_of import AsOfLookup
from tillhouse.operators.history import HistoryLayout
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension holding an entity's history, versioned by ``created_at``."""

    name: str
    entity: Entity
    key: str

    @property
    def table_name(self) -> str:
        """The table name used in reports."""
        return f"dim_{self.name}"

    @property
    def layout(self) -> HistoryLayout:
        """The ordering, validity period and surrogate key columns of the version history."""
        return HistoryLayout(
            self.entity.id, "created_at", self.entity.uuid, surrogate_key=self.key
        )

    def in_force(self, versions_df: DataFrame, *value_cols: str) -> AsOfLookup:
        """Build an as-of lookup over ``versions_df`` that returns ``value_cols``, by default the surrogate key."""
        return AsOfLookup(versions_df, self.entity.id, value_cols or [self.key])


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table built by applying the ``shape`` transform to an entity's latest records.

    Each row references the version of ``dimension`` valid at the record's ``created_at``. ``merge_keys`` identify a
    stored row, ``amount`` is the monetary measure column, and ``status`` is the column that load reports group by.
    """

    name: str
    entity: Entity
    dimension: Dimension
    shape: Callable[[DataFrame], DataFrame]
    merge_keys: tuple[str, ...]
    amount: str
    status: str | None = None

    @property
    def table_name(self) -> str:
        """The table name used in reports."""
        return f"fact_{self.name}"


def order_headers(orders: DataFrame) -> DataFrame:
    """Drop the order items, which are stored in their own fact table."""
    return orders.drop("order_items")


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item, with a 1-based line number and the order's keys and dates."""
    header_cols = (
        "order_id",
        "customer_id",
        "created_at",
        "order_date",
        "order_year",
        "order_month",
    )
    return (
        orders.select(
            *header_cols, posexplode_outer("order_items").alias("position", "item")
        )
        .filter(col("position").isNotNull())
        .select(*header_cols, (col("position") + 1).alias("line_no"), "item.*")
    )


def flat_payments(payments: DataFrame) -> DataFrame:
    """Flatten the payment metadata struct and add the payment hour and day of week (1 is Sunday)."""
    return payments.select(
        "*",
        "payment_metadata.*",
        hour("payment_timestamp").alias("payment_hour"),
        dayofweek("payment_timestamp").alias("payment_day_of_week"),
    ).drop("payment_metadata")


DIM_CUSTOMERS = Dimension("customers", CUSTOMERS, key="sk_customer")
DIM_PRODUCTS = Dimension("products", PRODUCTS, key="sk_product")

FACT_ORDERS = Fact(
    name="orders",
    entity=ORDERS,
    dimension=DIM_CUSTOMERS,
    shape=order_headers,
    merge_keys=("order_id", "created_at"),
    amount="total_amount",
)
FACT_ORDER_ITEMS = Fact(
    name="order_items",
    entity=ORDERS,
    dimension=DIM_PRODUCTS,
    shape=order_lines,
    merge_keys=("order_id", "product_id", "created_at"),
    amount="line_total",
)
FACT_PAYMENTS = Fact(
    name="payments",
    entity=PAYMENTS,
    dimension=DIM_CUSTOMERS,
    shape=flat_payments,
    merge_keys=("payment_id", "created_at"),
    amount="order_amount",
    status="payment_status",
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)
FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_PAYMENTS)
STAR_TABLES = DIMENSIONS + FACTS
