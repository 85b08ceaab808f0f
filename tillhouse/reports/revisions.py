"""Revenue as of each month end, with the revisions caused by late-arriving and corrected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import cast_money_total, sum_money
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import ORDERS


def compute_revenue_revisions(orders: DataFrame) -> DataFrame:
    """Compute each ``sales_month``'s order count and revenue as of every ``report_month`` that changed them.

    Uses deltas instead of rebuilding month-end snapshots. Each order is reduced to its latest version per landing
    month. A version newer than all previously landed ones adds its own sale and retracts the previous version's.
    """
    sales_month = when(
        col("order_status") == "completed", month_start("order_date")
    ).alias("sales_month")
    order_version = struct(*ORDERS.recency, sales_month, "total_amount")
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("report_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = Window.partitionBy("sales_month").orderBy("report_month")
    return (
        orders.groupBy(
            "order_id", month_start(col("landed_at").cast("date")).alias("report_month")
        )
        .agg(F.max(order_version).alias("landed"))
        .withColumn("known", F.max("landed").over(preceding_window))
        .filter("known IS NULL OR landed > known")
        .selectExpr("report_month", "stack(2, 1, landed, -1, known) AS (sign, record)")
        .filter("record.sales_month IS NOT NULL")
        .groupBy("record.sales_month", "report_month")
        .agg(
            F.sum("sign").alias("order_change"),
            sum_money(col("sign") * col("record.total_amount")).alias("revenue_change"),
        )
        .filter("order_change <> 0 OR revenue_change <> 0")
        .select(
            "sales_month",
            "report_month",
            F.sum("order_change").over(cumulative_window).alias("order_count"),
            cast_money_total(F.sum("revenue_change").over(cumulative_window)).alias(
                "revenue"
            ),
            "order_change",
            "revenue_change",
        )
    )


def monthly_revenue_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's completed order count and revenue as of every month end that revised them."""
    return compute_revenue_revisions(open_shop(spark, location).rows(ORDERS))
