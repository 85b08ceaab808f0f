"""Customer segmentation by clustering on recency, frequency and monetary (RFM) metrics."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, greatest, lit, log1p, stddev_pop

from tillhouse.defaults import REPORTING_DATE
from tillhouse.plans.shop import open_shop
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.session import checkpoint

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def assign_clusters(
    rfm_metrics: DataFrame, num_clusters: int, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the log-transformed, standardized RFM metrics.

    The log transform prevents outliers such as resellers from forming singleton clusters.
    """
    rfm_metrics = checkpoint(rfm_metrics)
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    row_count, means, stddevs = rfm_metrics.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return rfm_metrics.withColumn("cluster_id", lit(0))
    standardized = [
        (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_metrics.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.005, seed=seed
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def customer_clusters(
    spark: SparkSession, location: str, today: date = REPORTING_DATE, clusters: int = 3
) -> DataFrame:
    """Return the cluster of each customer with purchases, for validating the segments assigned by the shop."""
    return assign_clusters(
        compute_rfm_metrics(open_shop(spark, location).purchases(), today), clusters
    )
