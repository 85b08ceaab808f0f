"""Customer graph reports: linked accounts and proximity to chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, explode, lit, when

from tillhouse.operators.graph import find_connected_components, find_nearest_sources
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.shop import open_shop
from tillhouse.session import checkpoint
from tillhouse.sources.entities import CUSTOMERS, PAYMENTS

# An IP address shared by more customers than this is assumed to be a proxy and is not used to link them.
MAX_CUSTOMERS_PER_ADDRESS = 20


def group_linked_accounts(versions: DataFrame) -> DataFrame:
    """Group customers whose cleaned records share an email address or phone number, directly or transitively.

    Customers who share a contact each get an edge to the lowest customer id among them, avoiding pairwise edges.
    """
    email = col("email")
    phone = col("phone_clean")
    valid_contacts = array(
        when(email.contains("@"), email), when(phone.rlike("[1-9]"), phone)
    )
    contacts = versions.select(
        col("customer_id").alias("node"), explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("highest"))
        .filter("neighbour < highest")
    )
    components = find_connected_components(
        join_lookup(contacts, shared_contacts, ["contact"], "inner")
    )
    return (
        versions.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )


def compute_chargeback_distance(
    payments: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ADDRESS
) -> DataFrame:
    """Return each payer's nearest customer with a chargeback and the distance in ``hops`` over shared IP addresses."""
    customer_ips = checkpoint(
        payments.filter("customer_id <> 0")
        .groupBy(
            col("customer_id").alias("node"),
            col("payment_metadata.ip_address").alias("hub"),
        )
        .agg(bool_or("has_chargeback").alias("charged_back"))
    )
    shared_ips = (
        customer_ips.filter("hub <> ''")
        .groupBy("hub")
        .count()
        .filter(col("count").between(2, max_customers))
    )
    distances = find_nearest_sources(
        join_lookup(customer_ips, shared_ips, ["hub"], "left_semi").select(
            "node", "hub"
        ),
        customer_ips.filter("charged_back").select("node").distinct(),
    )
    return (
        customer_ips.select("node")
        .distinct()
        .join(distances, "node", "left")
        .select(
            col("node").alias("customer_id"),
            "hops",
            col("source").alias("nearest_source"),
        )
    )


def linked_customer_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Assign each customer to a group of accounts that have ever shared an email address or phone number."""
    return group_linked_accounts(open_shop(spark, location).rows(CUSTOMERS))


def chargeback_proximity(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of hops over shared IP addresses from each payer to a customer with a chargeback."""
    return compute_chargeback_distance(open_shop(spark, location).latest(PAYMENTS))
