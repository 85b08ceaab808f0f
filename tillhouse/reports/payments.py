"""Payment reports: attempts, outcomes, unpaid orders, reconciliation, chargebacks and velocity per IP address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.measures import (
    cast_money_total,
    safe_divide,
    sum_money,
    sum_or_zero,
)
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_global_row_number
from tillhouse.operators.trailing import with_rolling_sums
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import DIM_CUSTOMERS, FACT_PAYMENTS, flat_payments
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.entities import ORDERS, PAYMENTS

# An order's attempts are sorted within buckets of 2^16 consecutive payment ids.
_ID_BUCKET_BITS = 16

_SECONDS_PER_HOUR = 3600


def compute_status_shares(payments: DataFrame) -> DataFrame:
    """Compute each status's count and share, plus the count of payments with the same success and failure flags."""
    is_successful, is_failed, payment_count = map(
        col, ("is_successful_payment", "is_failed_payment", "payment_count")
    )
    counts = checkpoint(
        payments.groupBy("payment_status", is_successful, is_failed).agg(
            count("*").alias("payment_count")
        )
    )
    # Each flag maps to a single status, so only statuses with neither flag set share a flag combination.
    is_other = ~is_successful & ~is_failed
    total_count, other_count = counts.agg(
        sum_or_zero(payment_count), sum_or_zero(when(is_other, payment_count))
    ).first()
    return counts.withColumns(
        {
            "payment_share": safe_divide(payment_count, lit(total_count)),
            "flag_pair_count": when(is_other, other_count).otherwise(payment_count),
        }
    )


def summarize_order_attempts(payments: DataFrame) -> DataFrame:
    """Return each order's counts by status, status history in ``payment_id`` order, and first successful attempt.

    The history is concatenated per id bucket first. This bounds the size of each collected list and distributes
    orders with many attempts across the cluster, leaving only partial strings for the final aggregation.
    """
    count_exprs = {
        "attempt_count": count("*"),
        "success_count": count_if("is_successful_payment"),
        "failed_count": count_if("is_failed_payment"),
        "pending_count": count_if("is_pending_payment"),
    }
    status = coalesce(null_if_empty("payment_status"), lit("unknown"))
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_attempts = coalesce(F.sum("attempt_count").over(preceding_window), lit(0))
    return (
        payments.filter(col("order_id").isNotNull())
        .groupBy("order_id", shiftright("payment_id", _ID_BUCKET_BITS).alias("stretch"))
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            _collect_ordered("payment_id", status).alias("statuses"),
        )
        .withColumns(
            {
                "text": array_join("statuses", ">"),
                "success": array_position("statuses", "success"),
            }
        )
        .withColumn(
            "success", when(col("success") > 0, prior_attempts + col("success"))
        )
        .groupBy("order_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            array_join(_collect_ordered("stretch", col("text")), ">").alias(
                "status_history"
            ),
            F.min("success").alias("first_success_attempt"),
        )
    )


def _collect_ordered(sort_column: str, value: Column) -> Column:
    return sort_array(collect_list(struct(sort_column, value.alias("value"))))["value"]


def with_attempt_no(payments: DataFrame) -> DataFrame:
    """Number each order's payments from 1 by ascending ``payment_id``, dropping payments with a null ``order_id``."""
    numbered = with_global_row_number(
        payments.filter(col("order_id").isNotNull()),
        ["order_id", "payment_id"],
        "attempt_no",
    )
    order_offsets = numbered.groupBy("order_id").agg(F.min("attempt_no").alias("first"))
    attempt_no = (col("attempt_no") - col("first") + 1).alias("attempt_no")
    return join_lookup(numbered, order_offsets, ["order_id"], "inner").select(
        *payments.columns, attempt_no
    )


def find_unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no successful payment, with their attempt count and last attempt time."""
    attempts = payments.groupBy("order_id").agg(
        count("*").alias("attempt_count"),
        F.max("payment_timestamp").alias("last_attempt_at"),
        bool_or("is_successful_payment").alias("paid"),
    )
    return (
        orders.select(
            "order_id", "customer_id", "order_date", "order_status", "total_amount"
        )
        .join(attempts, "order_id", "left")
        .filter("paid IS NOT TRUE")
        .drop("paid")
        .fillna({"attempt_count": 0})
    )


def compute_order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile order totals against successful payments, keeping unmatched rows from both sides."""
    payment_totals = (
        payments.filter("is_successful_payment AND order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(count("*"), F.sum("order_amount"), F.sum("chargeback_amount"))
        .toDF("order_id", "success_count", "paid_amount", "charged_back")
    )
    balance = col("balance")
    outcome = (
        when(isnull("ordered"), "no_order")
        .when(col("success_count") == 0, "unpaid")
        .when(balance.isNull(), "unknown_total")
        .when(balance > 0, "underpaid")
        .when(balance < 0, "overpaid")
        .otherwise("settled")
    )
    return (
        orders.select("order_id", "total_amount", lit(True).alias("ordered"))
        .join(payment_totals, "order_id", "full")
        .fillna({"success_count": 0})
        .withColumns(
            {
                name: cast_money_total(coalesce(name, lit(0)))
                for name in ("paid_amount", "charged_back")
            }
        )
        .withColumn(
            "balance", cast_money_total(col("total_amount") - col("paid_amount"))
        )
        .withColumn("outcome", outcome)
        .drop("ordered")
    )


def compute_chargeback_stats(payments: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the chargeback rate, total and mean delay for successful payments, grouped by ``group_columns``."""
    has_chargeback = col("has_chargeback")
    return (
        payments.filter("is_successful_payment")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("payment_count"),
            count_if(has_chargeback).alias("chargeback_count"),
            safe_divide(count_if(has_chargeback), count("*")).alias("chargeback_rate"),
            sum_money("chargeback_amount").alias("chargeback_total"),
            avg(when(has_chargeback, col("chargeback_time_days"))).alias(
                "mean_days_to_chargeback"
            ),
        )
    )


def compute_hourly_velocity(payments: DataFrame, key: str) -> DataFrame:
    """Compute rolling one-hour attempts, failures and amount per ``key`` for each payment with a timestamp and key."""
    valid_payments = checkpoint(
        payments.filter(col("payment_timestamp").isNotNull() & (col(key) != "")).select(
            "payment_id", key, "payment_timestamp", "is_failed_payment", "order_amount"
        )
    )
    measures = {
        "attempts_1h": lit(1),
        "failures_1h": col("is_failed_payment").cast("int"),
        "amount_1h": coalesce("order_amount", lit(0)),
    }
    return (
        with_rolling_sums(
            valid_payments, key, "payment_timestamp", _SECONDS_PER_HOUR, measures
        )
        .select("payment_id", key, "payment_timestamp", *measures)
        .withColumn("amount_1h", cast_money_total("amount_1h"))
    )


def find_top_payer(payments: DataFrame) -> int | None:
    """Return the id of the customer with the most payments, breaking ties by lowest id."""
    top_row = (
        payments.groupBy("customer_id")
        .count()
        .orderBy(desc("count"), "customer_id")
        .first()
    )
    return top_row["customer_id"] if top_row else None


def payment_status_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows of the payment fact table by status and by success and failure flags."""
    return compute_status_shares(open_shop(spark, location).fact(FACT_PAYMENTS))


def payment_attempt_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's sequence of payment attempts."""
    return summarize_order_attempts(open_shop(spark, location).latest(PAYMENTS))


def payment_retry_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Return the payment success rate by attempt number and payment method."""
    payments = open_shop(spark, location).latest(PAYMENTS)
    return (
        with_attempt_no(
            payments.select(
                "order_id", "payment_id", "payment_method", "is_successful_payment"
            )
        )
        .groupBy("attempt_no", "payment_method")
        .agg(
            count("*").alias("payment_count"),
            count_if("is_successful_payment").alias("success_count"),
        )
        .withColumn("success_rate", safe_divide("success_count", "payment_count"))
    )


def unpaid_orders(spark: SparkSession, location: str) -> DataFrame:
    """The current orders that have no successful payment."""
    shop = open_shop(spark, location)
    return find_unpaid_orders(shop.latest(ORDERS), shop.latest(PAYMENTS))


def order_payment_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Classify each order as settled, unpaid, underpaid or overpaid, and flag payments with no matching order."""
    shop = open_shop(spark, location)
    return compute_order_balances(shop.latest(ORDERS), shop.latest(PAYMENTS))


def chargeback_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return chargeback rates, losses and delays by payment method, gateway and fraud risk level."""
    payments = open_shop(spark, location).latest(PAYMENTS)
    return compute_chargeback_stats(
        payments, "payment_method", "payment_gateway", "fraud_risk_level"
    )


def ip_payment_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Return attempts and failures from each payment's IP address over the trailing hour, to detect card testing."""
    return compute_hourly_velocity(
        flat_payments(open_shop(spark, location).latest(PAYMENTS)), "ip_address"
    )


def top_payer_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the top payer's payments, numbered chronologically, each with its matching customer dimension version."""
    shop = open_shop(spark, location)
    period_columns = DIM_CUSTOMERS.layout.period
    # Finding the top payer needs no dimension lookup. The customer filter is then pushed down to both sides of the as-of join.
    customer_id, fact = run_concurrently(
        spark,
        [
            lambda: find_top_payer(shop.fact(FACT_PAYMENTS)),
            lambda: shop.fact(FACT_PAYMENTS, "sk_customer", *period_columns),
        ],
    )
    customer_payments = fact.filter(col("customer_id") == customer_id)
    projected = customer_payments.select(
        "payment_id", "customer_id", "sk_customer", "created_at", *period_columns
    )
    history = with_global_row_number(
        projected, ["created_at", "payment_id"], "payment_no"
    )
    return history.select(
        "payment_id",
        "customer_id",
        "payment_no",
        "sk_customer",
        "created_at",
        *period_columns,
    )
