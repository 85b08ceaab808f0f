"""Serving layer for the star schema: catalog tables over the curated directories, and post-load reporting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.records import union_all
from tillhouse.plans.curation import get_latest_records
from tillhouse.plans.first_loads import first_load
from tillhouse.plans.star import FACT_ORDERS, FACTS, STAR_TABLES, Dimension, Fact
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.catalog import (
    create_schema,
    list_partition_values,
    read_with_schema,
    register_table,
    sync_partitions,
)

# The orders schema that reporting tools expect. Three of these columns are not stored and are read as null.
SERVING_ORDERS = """
    order_id bigint, customer_id bigint, order_date date, order_status string, total_amount decimal(12,2),
    shipping_amount decimal(10,2), tax_amount decimal(10,2), discount_amount decimal(12,2), grand_total decimal(12,2),
    shipping_method string, shipping_country string, sk_customer bigint, order_year int, order_month int
"""

DIMENSION_PREVIEW_ROWS = 10
FACT_PREVIEW_ROWS = 5


def register_star_tables(warehouse: Warehouse, schema: str) -> None:
    """Register the five curated tables as ``<schema>.customers``, ``<schema>.orders`` and so on."""
    spark = warehouse.spark
    # Give the schema its own location, because dropping a schema deletes its directory.
    create_schema(spark, schema, f"{warehouse.base}/schemas/{schema}")
    run_concurrently(
        spark,
        [
            partial(
                register_table,
                spark,
                f"{schema}.{table.name}",
                warehouse.path(table),
                table.entity.partition_by,
            )
            for table in STAR_TABLES
        ],
    )


def sync_star_partitions(spark: SparkSession, schema: str) -> None:
    """Sync the catalog's partition metadata with storage. The tables stay registered during the sync."""
    run_concurrently(
        spark,
        [
            partial(sync_partitions, spark, f"{schema}.{table.name}")
            for table in STAR_TABLES
        ],
    )


def list_star_partitions(spark: SparkSession, schema: str) -> DataFrame:
    """Return the year and month of each registered table's partitions, as listed in the catalog at call time."""

    def list_table_partitions(table: Dimension | Fact) -> DataFrame:
        partitions_df = list_partition_values(spark, f"{schema}.{table.name}").select(
            lit(table.name), *table.entity.partition_by
        )
        return partitions_df.toDF("table_name", "partition_year", "partition_month")

    return union_all(
        run_concurrently(
            spark, [partial(list_table_partitions, table) for table in STAR_TABLES]
        )
    )


def create_star_views(warehouse: Warehouse) -> None:
    """Create a temp view per curated table, plus ``current_<name>`` per fact, for running SQL without a catalog."""
    for table in STAR_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    for fact in FACTS:
        warehouse.current(fact).createOrReplaceTempView(f"current_{fact.name}")


def count_rows_per_partition(spark: SparkSession, schema: str) -> DataFrame:
    """Count the rows in each partition of the registered tables, reading them through the catalog."""
    return union_all(
        spark.table(f"{schema}.{table.name}")
        .groupBy(lit(table.name), *table.entity.partition_by)
        .count()
        .toDF("table_name", "partition_year", "partition_month", "row_count")
        for table in STAR_TABLES
    )


def preview_table(warehouse: Warehouse, table: Dimension | Fact) -> DataFrame:
    """Return the first few rows of a curated table, ordered by id."""
    row_limit = (
        DIMENSION_PREVIEW_ROWS if isinstance(table, Dimension) else FACT_PREVIEW_ROWS
    )
    return warehouse.read(table).orderBy(table.entity.id, "created_at").limit(row_limit)


def show_star_tables(warehouse: Warehouse) -> None:
    """Print the schema and a preview of each curated table."""

    def fetch_preview(table: Dimension | Fact) -> DataFrame:
        return checkpoint(preview_table(warehouse, table))

    for table, preview_df in zip(
        STAR_TABLES,
        run_concurrently(
            warehouse.spark, [partial(fetch_preview, table) for table in STAR_TABLES]
        ),
    ):
        print(table.table_name)
        preview_df.printSchema()
        preview_df.show()


def compute_load_funnel(warehouse: Warehouse) -> DataFrame:
    """Count the source, candidate, loaded, unmatched and active rows of each curated table after an initial load."""
    metric_names = (
        "source_rows",
        "source_ids",
        "candidate_rows",
        "loaded_rows",
        "active_rows",
    )

    def aggregate_metrics(
        table: Dimension | Fact, df: DataFrame, **metrics: Column
    ) -> DataFrame:
        null_count = lit(None).cast("bigint")
        table_name = lit(table.table_name).alias("table_name")
        return df.agg(
            table_name,
            *[metrics.get(name, null_count).alias(name) for name in metric_names],
        )

    metric_dfs = []
    for table in STAR_TABLES:
        entity, row_count = table.entity, count("*")
        source_df = warehouse.read(entity)
        target_df = warehouse.read(table)
        source_metrics = {
            "source_rows": row_count,
            "source_ids": count_distinct(entity.id),
        }
        if isinstance(table, Dimension):
            metric_dfs.append(
                aggregate_metrics(
                    table, source_df, **source_metrics, candidate_rows=row_count
                )
            )
            metric_dfs.append(
                aggregate_metrics(
                    table,
                    target_df,
                    loaded_rows=row_count,
                    active_rows=count_if(table.layout.active_flag),
                )
            )
        else:
            candidates_df = table.shape(get_latest_records(source_df, entity))
            metric_dfs.append(aggregate_metrics(table, source_df, **source_metrics))
            metric_dfs.append(
                aggregate_metrics(table, candidates_df, candidate_rows=row_count)
            )
            metric_dfs.append(
                aggregate_metrics(
                    table, target_df, loaded_rows=count(table.dimension.key)
                )
            )
    return (
        union_all(metric_dfs)
        .groupBy("table_name")
        .agg(*[F.max(name).alias(name) for name in metric_names])
        .select(
            "table_name",
            *metric_names[:-1],
            (col("candidate_rows") - col("loaded_rows")).alias("unmatched_rows"),
            "active_rows",
            safe_divide(100 * col("active_rows"), "loaded_rows").alias(
                "active_percent"
            ),
        )
    )


def register_curated_tables(
    spark: SparkSession, raw_dir: str, schema: str = "tillhouse_scratch"
) -> DataFrame:
    """Build a scratch star schema, register it, and count the rows in each partition of each table."""
    register_star_tables(first_load(spark, raw_dir, *STAR_TABLES), schema)
    # Materialize the counts now, because the next call re-registers the same table names at other locations.
    return checkpoint(count_rows_per_partition(spark, schema))


def serving_orders_by_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a scratch order fact and read it with the schema that reporting tools expect."""
    return read_with_schema(
        spark, first_load(spark, raw_dir, FACT_ORDERS).path(FACT_ORDERS), SERVING_ORDERS
    )


def post_load_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a scratch star schema, preview its tables, and return the row count reconciliation for each."""
    warehouse = first_load(spark, raw_dir, *STAR_TABLES)
    show_star_tables(warehouse)
    return compute_load_funnel(warehouse)
