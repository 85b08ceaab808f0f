"""A common read interface to shop data for audits, reports and models, backed by a raw zone or a warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col

from tillhouse.cleaning import refresh_age_columns, clean_rows
from tillhouse.defaults import REPORTING_DATE
from tillhouse.operators.history import compute_validity_periods
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import deduplicate_records, latest_per_key
from tillhouse.plans.star import (
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    Dimension,
    Fact,
    order_lines,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import scratch_table
from tillhouse.sources.entities import ORDERS, Entity
from tillhouse.sources.raw import RawZone
from tillhouse.sources.storage import HadoopPath


class Shop(ABC):
    """Source-independent access to cleaned records and facts.

    Spark cannot prune the nested fields of an array across a shuffle, so methods that return order items take the
    ``item_fields`` to keep; an empty sequence keeps all. ``attributes`` are columns of the dimension version that a
    fact row references, and replace fact columns of the same name.
    """

    @abstractmethod
    def rows(self, entity: Entity) -> DataFrame:
        """Return all cleaned versions, possibly with duplicates. Avoids a shuffle when duplicates do not matter."""

    @abstractmethod
    def records(self, entity: Entity) -> DataFrame:
        """Return all cleaned versions, deduplicated."""

    @abstractmethod
    def latest(self, entity: Entity, item_fields: Sequence[str] = ()) -> DataFrame:
        """Return the latest cleaned record for each id."""

    @abstractmethod
    def fact(self, fact: Fact, *attributes: str) -> DataFrame:
        """Return the fact rows for the latest loaded record of each id."""

    @abstractmethod
    def booked_orders(self, item_fields: Sequence[str] = ()) -> DataFrame:
        """Return the orders in the order fact, in a form that :meth:`lines_of` accepts."""

    @abstractmethod
    def lines_of(self, orders_df: DataFrame, *attributes: str) -> DataFrame:
        """Return the order item fact rows for a subset of :meth:`booked_orders` or of the :meth:`latest` orders."""

    def first_versions(self, entity: Entity) -> DataFrame:
        """Return each id's ``first_created_at``. History has no gaps, so a valid version exists from then on."""
        return (
            self.rows(entity)
            .groupBy(entity.id)
            .agg(F.min("created_at").alias("first_created_at"))
        )

    def completed_orders(self, item_fields: Sequence[str] = ()) -> DataFrame:
        """Return the orders that count as sales: their latest record is completed and has a valid date."""
        return self.latest(ORDERS, item_fields).filter(
            "order_status = 'completed' AND order_date IS NOT NULL"
        )

    def purchases(self, item_fields: Sequence[str] = ()) -> DataFrame:
        """Return the completed orders that belong to a customer, excluding anonymous ones (customer id 0)."""
        return self.completed_orders(item_fields).filter("customer_id <> 0")


class RawShop(Shop):
    """Derives data on demand from the raw zone, reading only the required columns."""

    def __init__(self, raw_zone: RawZone, today: date):
        self._raw = raw_zone
        self._today = today

    def rows(self, entity: Entity) -> DataFrame:
        return clean_rows(self._raw.read(entity), entity, self._today)

    def records(self, entity: Entity) -> DataFrame:
        return clean_rows(
            deduplicate_records(self._raw.read(entity), entity.uuid),
            entity,
            self._today,
        )

    def latest(self, entity: Entity, item_fields: Sequence[str] = ()) -> DataFrame:
        return clean_rows(
            _get_latest_per_id(self._raw.read(entity), entity, item_fields),
            entity,
            self._today,
        )

    def fact(self, fact: Fact, *attributes: str) -> DataFrame:
        return self._with_version(
            fact.shape(self.latest(fact.entity)), fact.dimension, attributes
        )

    def booked_orders(self, item_fields: Sequence[str] = ()) -> DataFrame:
        return self._with_version(
            self.latest(ORDERS, item_fields), FACT_ORDERS.dimension, attributes=()
        )

    def lines_of(self, orders_df: DataFrame, *attributes: str) -> DataFrame:
        return self._with_version(order_lines(orders_df), DIM_PRODUCTS, attributes)

    def versions(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return each version's id, surrogate key, validity period and ``attributes``, as an initial load would."""
        spec = dimension.layout
        extra_cols = [
            name
            for name in attributes
            if name not in (*spec.order, spec.key, *spec.period)
        ]
        records_df = self.records(dimension.entity).withColumnRenamed(
            spec.active_flag, spec.source_flag
        )
        return scratch_table(
            compute_validity_periods(records_df, spec, spec.key, extra_cols)
        )

    def _with_version(
        self, df: DataFrame, dimension: Dimension, attributes: Sequence[str]
    ) -> DataFrame:
        """Keep rows with a dimension version valid at ``created_at``. The as-of join is only needed for attributes."""
        if attributes:
            return dimension.in_force(
                self.versions(dimension, *attributes), *attributes
            ).join(df, "created_at")
        joined_df = join_lookup(
            df, self.first_versions(dimension.entity), [dimension.entity.id], "inner"
        )
        return joined_df.filter("first_created_at <= created_at").drop(
            "first_created_at"
        )


class WarehouseShop(Shop):
    """Reads warehouse tables. Stored age columns are as of each row's load date, so they are recomputed on read."""

    def __init__(self, warehouse: Warehouse, today: date):
        self._warehouse = warehouse
        self._today = today

    def rows(self, entity: Entity) -> DataFrame:
        return refresh_age_columns(self._warehouse.read(entity), entity, self._today)

    def records(self, entity: Entity) -> DataFrame:
        return self.rows(entity)

    def latest(self, entity: Entity, item_fields: Sequence[str] = ()) -> DataFrame:
        return _get_latest_per_id(self.rows(entity), entity, item_fields)

    def fact(self, fact: Fact, *attributes: str) -> DataFrame:
        current_df = self._warehouse.current(fact)
        surrogate_key = fact.dimension.key
        if fact is FACT_ORDERS:
            current_df = refresh_age_columns(current_df, ORDERS, self._today)
        dimension_cols = [name for name in attributes if name != surrogate_key]
        if not dimension_cols:
            return current_df
        versions_df = refresh_age_columns(
            self._warehouse.read(fact.dimension), fact.dimension.entity, self._today
        )
        return current_df.drop(*dimension_cols).join(
            versions_df.select(surrogate_key, *dimension_cols), surrogate_key
        )

    def booked_orders(self, item_fields: Sequence[str] = ()) -> DataFrame:
        return self.fact(FACT_ORDERS)

    def lines_of(self, orders_df: DataFrame, *attributes: str) -> DataFrame:
        return self.fact(FACT_ORDER_ITEMS, *attributes).join(
            orders_df, ["order_id", "created_at"], "left_semi"
        )


def open_shop(spark: SparkSession, location: str, today: date = REPORTING_DATE) -> Shop:
    """Return a :class:`Shop` for ``location``, which is either a warehouse base directory or a raw zone."""
    if (HadoopPath(spark, location) / "clean").exists():
        return WarehouseShop(Warehouse(spark, location), today)
    return RawShop(RawZone(spark, location), today)


def _get_latest_per_id(
    df: DataFrame, entity: Entity, item_fields: Sequence[str]
) -> DataFrame:
    if item_fields:
        pruned_items = arrays_zip(
            *[col(f"order_items.{name}").alias(name) for name in item_fields]
        )
        df = df.withColumn("order_items", pruned_items)
    return latest_per_key(df, [entity.id], entity.recency)
