"""Payment audits: fees, fraud scores, consistency with orders, duplicate charges and repeated failures."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.audits.verdicts import verdict
from tillhouse.functions.convert import flag, to_decimal
from tillhouse.functions.measures import map_lookup
from tillhouse.functions.shop_rules import amounts_match, base_fraud_score, fee_rate
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import explode_rule_violations
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import ORDERS, PAYMENTS

# Lower and upper bounds on the stored fraud score minus the rule-based score.
FRAUD_SCORE_TOLERANCE = (Decimal("-0.05"), Decimal("0.15"))


@dataclass(frozen=True)
class AttemptLimit:
    """A rule that is violated when an order has more than ``allowed`` payments with a given status."""

    name: str
    severity: str
    allowed: int


ATTEMPT_LIMITS = {
    "success": AttemptLimit("multiple_successes", "error", allowed=1),
    "failed": AttemptLimit("many_failures", "warning", allowed=3),
}


def with_attempt_limit(payments_df: DataFrame) -> DataFrame:
    """Add ``rule_name``, ``severity`` and ``allowed``, dropping rows with no order ID or no limit for their status."""
    status = col("payment_status")
    limits = ATTEMPT_LIMITS.items()
    return payments_df.filter(
        col("order_id").isNotNull() & status.isin(*ATTEMPT_LIMITS)
    ).withColumns(
        {
            "rule_name": map_lookup(
                status, {value: limit.name for value, limit in limits}
            ),
            "severity": map_lookup(
                status, {value: limit.severity for value, limit in limits}
            ),
            "allowed": map_lookup(
                status, {value: limit.allowed for value, limit in limits}
            ),
        }
    )


def audit_attempts(payments_df: DataFrame) -> DataFrame:
    """Return one row per order and attempt limit exceeded by its cleaned payments."""
    counts_df = payments_df.groupBy("order_id", "payment_status").agg(
        count("*").alias("payment_count")
    )
    violations_df = with_attempt_limit(counts_df).filter("payment_count > allowed")
    return violations_df.select("order_id", "rule_name", "severity", "payment_count")


def audit_fees(payments_df: DataFrame) -> DataFrame:
    """Recompute each cleaned payment's fee and net amount from its method, since the stored rate lacks precision."""
    unrounded_fee = col("order_amount") * col("expected_rate")
    fee = col("transaction_fee")
    expected_fee = col("expected_fee")
    return (
        payments_df.withColumn("expected_rate", fee_rate(col("payment_method")))
        .withColumn("expected_fee", to_decimal(unrounded_fee))
        .withColumn("expected_net", to_decimal(col("order_amount") - unrounded_fee))
        .select(
            "payment_id",
            "payment_method",
            "order_amount",
            "expected_rate",
            "expected_fee",
            "expected_net",
            to_decimal(fee - expected_fee, 12).alias("fee_difference"),
            verdict(
                amounts_match(fee, expected_fee),
                amounts_match(col("net_amount"), col("expected_net")),
            ),
        )
    )


def audit_fraud_scores(payments_df: DataFrame) -> DataFrame:
    """Compute each cleaned payment's rule-based fraud score and flag stored scores outside the tolerance."""
    first_attempts_df = payments_df.groupBy("order_id").agg(
        F.min("payment_id").alias("first_payment_id")
    )
    score_inputs = map(
        col, ("payment_method", "customer_segment", "order_amount", "is_retry")
    )
    return (
        join_lookup(payments_df, first_attempts_df, ["order_id"])
        .withColumn("is_retry", flag(col("payment_id") > col("first_payment_id")))
        .select(
            "payment_id",
            "order_id",
            "is_retry",
            base_fraud_score(*score_inputs).alias("base_score"),
            "fraud_score",
        )
        .withColumn(
            "out_of_band",
            ~(col("fraud_score") - col("base_score")).between(*FRAUD_SCORE_TOLERANCE),
        )
    )


def audit_against_orders(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return one row per cleaned payment and mismatch with its order. Nulls do not count as mismatches."""
    order_lookup_df = orders_df.select(
        "order_id", col("customer_id").alias("ordered_by"), "total_amount", "order_date"
    )
    rules = {
        "other_customer": col("customer_id") != col("ordered_by"),
        "other_amount": ~amounts_match(col("order_amount"), col("total_amount")),
        "before_order": col("payment_date") < col("order_date"),
    }
    violations_df = explode_rule_violations(
        join_lookup(payments_df, order_lookup_df, ["order_id"], "inner"), rules
    )
    return violations_df.select(
        "payment_id",
        "rule_name",
        "order_id",
        "payment_status",
        "order_amount",
        "total_amount",
    )


def payment_scenario_check(spark: SparkSession, location: str) -> DataFrame:
    """Return orders with multiple successful payments (error) or more than three failed payments (warning)."""
    return audit_attempts(open_shop(spark, location).latest(PAYMENTS))


def payment_fee_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each current payment was charged the correct fee for its payment method."""
    return audit_fees(open_shop(spark, location).latest(PAYMENTS))


def fraud_base_score(spark: SparkSession, location: str) -> DataFrame:
    """Return the rule-based and stored fraud scores for each current payment."""
    return audit_fraud_scores(open_shop(spark, location).latest(PAYMENTS))


def payment_order_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return current payments that predate their order or differ from it in customer or amount."""
    shop = open_shop(spark, location)
    return audit_against_orders(shop.latest(PAYMENTS), shop.latest(ORDERS))
