"""Time-series reports: daily revenue, monthly mix, seasonality and delivery times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    explode,
    inline,
    lit,
    struct,
    transform,
    unix_date,
    when,
    year,
)

from tillhouse.functions.dates import (
    ORDER_PEAK_MONTHS,
    REGISTRATION_PEAK_MONTHS,
    is_weekend,
    month_start,
    season,
)
from tillhouse.functions.measures import (
    cast_money_total,
    safe_divide,
    share_of_group_total,
    sum_money,
)
from tillhouse.functions.text import lower_label
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import CUSTOMERS, ORDERS

ROLLING_WINDOW_DAYS = (7, 28)
ORDER_MIX_ATTRIBUTES = (
    "customer_segment",
    "delivery_country",
    "payment_method",
    "shipping_method",
    "order_status",
)


def compute_revenue_trend(sales_df: DataFrame, group_col: str) -> DataFrame:
    """Return daily revenue per ``group_col``, with rolling calendar-day and year-to-date totals."""
    daily_window = Window.partitionBy(group_col).orderBy(unix_date("order_date"))
    windows = {
        f"revenue_{days}d": daily_window.rangeBetween(1 - days, 0)
        for days in ROLLING_WINDOW_DAYS
    }
    windows["revenue_ytd"] = Window.partitionBy(group_col, year("order_date")).orderBy(
        "order_date"
    )
    return (
        sales_df.groupBy(group_col, "order_date")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("revenue"),
        )
        .withColumns(
            {
                name: cast_money_total(F.sum("revenue").over(window))
                for name, window in windows.items()
            }
        )
    )


def compute_monthly_mix(
    df: DataFrame, date_col: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Return the count and share of each attribute's values per month of ``date_col``, in a single pass.

    Each attribute is an array column, so a row can contribute one value or several, such as one per order item.
    """
    attribute_structs = array(
        *[
            struct(lit(name), values.alias("values"))
            for name, values in attributes.items()
        ]
    )
    return (
        df.filter(col(date_col).isNotNull())
        .select(
            month_start(date_col).alias("month_start"),
            inline(attribute_structs).alias("attribute_name", "values"),
        )
        .select(
            "month_start", "attribute_name", explode("values").alias("attribute_value")
        )
        .groupBy("month_start", "attribute_name", "attribute_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "mix_share",
            share_of_group_total("row_count", "month_start", "attribute_name"),
        )
    )


def aggregate_activity_by_season(
    events_df: DataFrame, activity: str, date_col: str, peak_months: Sequence[int]
) -> DataFrame:
    """Return each customer segment's event distribution by the season and weekend flag of ``date_col``."""
    return (
        events_df.filter(col(date_col).isNotNull())
        .groupBy(
            lit(activity).alias("activity"),
            lower_label("customer_segment").alias("customer_segment"),
            season(date_col, peak_months).alias("season"),
            is_weekend(date_col).alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("event_count"),
            count_distinct(date_col).alias("active_days"),
        )
        .withColumn(
            "event_share", share_of_group_total("event_count", "customer_segment")
        )
    )


def compute_delivery_time_stats(orders_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the mean, median, 95th percentile and maximum days from order to delivery per group.

    Durations are whole days, so exact percentiles can be computed from a small histogram without sorting the orders.
    """
    days, count = col("days"), col("count")
    group_window = Window.partitionBy(*group_cols)

    def percentile(level: int) -> Column:
        return F.min(when(100 * col("up_to_here") >= level * col("in_group"), days))

    return (
        orders_df.groupBy(
            *group_cols, datediff("delivery_date", "order_date").alias("days")
        )
        .count()
        .filter(days >= 0)
        .withColumn("up_to_here", F.sum(count).over(group_window.orderBy(days)))
        .withColumn("in_group", F.sum(count).over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("order_count"),
            safe_divide(F.sum(days * count), F.sum(count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
            F.max(days).alias("max_days"),
        )
    )


def daily_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return daily revenue per delivery country with trailing 7-day, 28-day and year-to-date totals."""
    return compute_revenue_trend(
        open_shop(spark, location).completed_orders(), "delivery_country"
    )


def monthly_mix_shares(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly orders by segment, country, payment method, shipping method and status, and lines by category."""
    attributes = {name: array(name) for name in ORDER_MIX_ATTRIBUTES}
    attributes["category"] = transform("order_items.category", lower_label)
    return compute_monthly_mix(
        open_shop(spark, location).latest(ORDERS, ["category"]),
        "order_date",
        attributes,
    )


def registration_mix_shares(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's new customers by segment, country and preferred payment method."""
    attributes = {
        "customer_segment": array(lower_label("customer_segment")),
        "country": array("country"),
        "preferred_payment_method": array(lower_label("preferred_payment_method")),
    }
    return compute_monthly_mix(
        open_shop(spark, location).latest(CUSTOMERS), "registration_date", attributes
    )


def seasonal_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of orders and registrations by season and weekend flag for each customer segment."""
    shop = open_shop(spark, location)
    orders_df = aggregate_activity_by_season(
        shop.latest(ORDERS), "order", "order_date", ORDER_PEAK_MONTHS
    )
    signups_df = aggregate_activity_by_season(
        shop.latest(CUSTOMERS),
        "registration",
        "registration_date",
        REGISTRATION_PEAK_MONTHS,
    )
    return orders_df.unionByName(signups_df)


def delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return delivery time statistics per year, shipping method and country."""
    orders_df = open_shop(spark, location).latest(ORDERS)
    return compute_delivery_time_stats(
        orders_df, "order_year", "shipping_method", "delivery_country"
    )
