"""Customer reports: address history, month-end snapshots, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
)

from tillhouse.defaults import REPORTING_DATE
from tillhouse.functions.dates import days_since, month_start
from tillhouse.functions.measures import cast_money_total, safe_divide, sum_money
from tillhouse.functions.text import lower_label
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import (
    with_global_row_number,
    with_adjacent_values,
    with_preceding_aggregate,
)
from tillhouse.operators.records import latest_per_key
from tillhouse.plans.shop import open_shop
from tillhouse.session import checkpoint
from tillhouse.sources.entities import CUSTOMERS

SCORE_LEVELS = 5


def compute_address_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive cleaned customer versions with the same ``row_hash`` into address periods.

    Versions and periods get global row numbers, and per-customer counts are differences between those numbers.
    This way, no customer's history has to fit in a single task.
    """
    sort_columns = ["customer_id", "created_at", "customer_uuid"]
    numbered = with_global_row_number(
        versions.select(*sort_columns, "full_address", "row_hash"),
        sort_columns,
        "version",
    )
    lagged = with_adjacent_values(
        numbered, ["customer_id"], "version", -1, {"previous_hash": "row_hash"}
    )
    period_starts = with_global_row_number(
        lagged.filter("row_hash IS DISTINCT FROM previous_hash"), ["version"], "period"
    )
    periods = with_adjacent_values(
        period_starts,
        ["customer_id"],
        "period",
        1,
        {"effective_to": "created_at", "end": "version"},
    )
    bounds = (
        period_starts.groupBy("customer_id")
        .agg(F.min("period").alias("first_period"))
        .join(
            numbered.groupBy("customer_id").agg(F.max("version").alias("last_version")),
            "customer_id",
        )
    )
    return join_lookup(periods, bounds, ["customer_id"], "inner").select(
        "customer_id",
        (col("period") - col("first_period") + 1).cast("int").alias("period_no"),
        "full_address",
        "row_hash",
        col("created_at").alias("effective_from"),
        "effective_to",
        (coalesce("end", col("last_version") + 1) - col("version")).alias(
            "version_count"
        ),
    )


def count_month_end_customers(
    versions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers and open accounts per country and segment at each month end in a range.

    Only a customer's latest version in each month is used; versions before the range are assigned to its first
    month. Versions with the same validity interval are pre-aggregated before being exploded into months.
    """
    range_start = month_start(lit(first_month))
    range_end = month_start(lit(last_month))
    versions_with_month = versions.filter(
        month_start("created_at") <= range_end
    ).withColumn("since", greatest(month_start("created_at"), range_start))
    next_change = lead("since").over(Window.partitionBy("customer_id").orderBy("since"))
    return (
        latest_per_key(versions_with_month, ["customer_id", "since"], CUSTOMERS.recency)
        .withColumn("until", coalesce(add_months(next_change, -1), range_end))
        .groupBy(
            "since",
            "until",
            "country_code",
            lower_label("customer_segment").alias("customer_segment"),
        )
        .agg(count("*").alias("customers"), count_if("is_active").alias("open"))
        .withColumn(
            "month", explode(sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
        )
        .groupBy(
            last_day("month").alias("month_end"), "country_code", "customer_segment"
        )
        .agg(
            F.sum("customers").alias("customer_count"),
            F.sum("open").alias("open_accounts"),
        )
    )


def compute_rfm_metrics(purchases: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since the last order, order count and total spend."""
    return purchases.groupBy("customer_id").agg(
        days_since(F.max("order_date"), today).alias("recency_days"),
        count("*").alias("frequency"),
        sum_money("total_amount").alias("monetary"),
    )


def with_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5, based on the share of customers ranked strictly lower.

    The cumulative sum runs over customer counts per distinct value, so ties get the same score.
    """
    ranking_exprs = {
        "r_score": cast_money_total(-col("recency_days")),
        "f_score": cast_money_total("frequency"),
        "m_score": col("monetary"),
    }
    scored = checkpoint(rfm_metrics)
    customer_count = max(scored.count(), 1)
    unpivoted = scored.unpivot(
        [],
        [expr.alias(name) for name, expr in ranking_exprs.items()],
        "measure",
        "merit",
    )
    ranked = with_preceding_aggregate(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure"],
        ["merit"],
        F.sum,
        "count",
        "worse",
    )
    score = F.expr(f"int(1 + {SCORE_LEVELS} * coalesce(worse, 0) div {customer_count})")
    score_lookup = checkpoint(ranked.select("measure", "merit", score.alias("score")))
    for name, expr in ranking_exprs.items():
        measure_scores = score_lookup.filter(col("measure") == name).select(
            "merit", col("score").alias(name)
        )
        scored = (
            scored.withColumn("merit", expr).join(measure_scores, "merit").drop("merit")
        )
    return scored


def compute_cohort_activity(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each first-purchase cohort."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        purchases.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), sum_money("spent").alias("revenue"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), "cohort_size").alias(
                "value_per_customer"
            ),
        )
    )


def customer_address_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's address periods, merging consecutive versions with an unchanged address."""
    return compute_address_periods(open_shop(spark, location).records(CUSTOMERS))


def customer_month_end_snapshots(
    spark: SparkSession,
    location: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return month-end snapshots of the customer base, rebuilt from the version history."""
    return count_month_end_customers(
        open_shop(spark, location).rows(CUSTOMERS), first_month, last_month
    )


def customer_rfm(
    spark: SparkSession, location: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return recency, frequency and monetary value, each scored from 1 to 5, for every customer with a purchase."""
    return with_rfm_scores(
        compute_rfm_metrics(open_shop(spark, location).purchases(), today)
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return retention and lifetime value for each monthly cohort of first-time buyers."""
    return compute_cohort_activity(open_shop(spark, location).purchases())
