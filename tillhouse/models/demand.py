"""Daily demand forecast: each category's recent baseline times the shop-wide month and weekday seasonal indices."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    dayofweek,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import lower_label
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import order_lines
from tillhouse.session import checkpoint

# Lookback window before the forecast period, used to estimate each category's baseline.
BASELINE_WINDOW_DAYS = 182


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum the units sold per item category and day, excluding returns and order lines without a category."""
    return (
        lines.filter("quantity > 0")
        .groupBy(
            lower_label("category").alias("category"),
            col("order_date").alias("sales_date"),
        )
        .agg(F.sum("quantity").alias("units"))
        .filter("category <> ''")
    )


def forecast_units(
    daily_units: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast daily units over a period for every category with prior sales, using only data before ``first_day``."""
    history = daily_units.filter(col("sales_date") < first_day)
    month_indices, weekday_indices = _compute_seasonal_indices(history)

    def seasonal_factor(day: Column) -> Column:
        return element_at(lit(month_indices), F.month(day)) * element_at(
            lit(weekday_indices), dayofweek(day)
        )

    baseline_start = first_day - timedelta(BASELINE_WINDOW_DAYS)
    days_on_sale = sequence(
        greatest("first_sale", lit(baseline_start)), lit(first_day - timedelta(1))
    )
    weighted_days = aggregate(
        days_on_sale, lit(0.0), lambda acc, day: acc + seasonal_factor(day)
    )
    return (
        history.groupBy("category")
        .agg(
            F.min("sales_date").alias("first_sale"),
            sum_or_zero(when(col("sales_date") >= baseline_start, col("units"))).alias(
                "recent_units"
            ),
        )
        .select("category", (col("recent_units") / weighted_days).alias("level"))
        .withColumn("sales_date", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "category",
            "sales_date",
            (col("level") * seasonal_factor(col("sales_date"))).alias("forecast_units"),
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    location: str,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return forecast and actual units per category and day over a period."""
    sales = open_shop(spark, location).completed_orders(["category", "quantity"])
    daily_units = checkpoint(aggregate_daily_units(order_lines(sales)))
    return (
        forecast_units(daily_units, first_day, last_day)
        .join(daily_units, ["category", "sales_date"], "left")
        .select(
            "category",
            "sales_date",
            coalesce("units", lit(0)).alias("actual_units"),
            "forecast_units",
        )
    )


def _compute_seasonal_indices(history: DataFrame) -> tuple[list[float], list[float]]:
    """Return the 12 month and 7 weekday indices relative to the mean trading day, defaulting to 1 without data.

    All categories are pooled, because a few years of history have too few samples of each month to fit them separately.
    """
    daily_totals = history.groupBy("sales_date").agg(F.sum("units").alias("units"))
    with_date_parts = daily_totals.select(
        F.month("sales_date").alias("month"),
        dayofweek("sales_date").alias("weekday"),
        "units",
    )
    means_df = with_date_parts.groupingSets(
        [["month"], ["weekday"], []], "month", "weekday"
    ).agg(avg("units"))
    means = {(month, weekday): mean for month, weekday, mean in means_df.collect()}
    overall_mean = means.get((None, None), 1.0)
    return (
        [
            means.get((month, None), overall_mean) / overall_mean
            for month in range(1, 13)
        ],
        [
            means.get((None, weekday), overall_mean) / overall_mean
            for weekday in range(1, 8)
        ],
    )
