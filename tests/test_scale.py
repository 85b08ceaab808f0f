"""Tests for the physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tests.support import physical_plan
from tillhouse.operators.as_of import AsOfLookup
from tillhouse.operators.joins import join_lookup
from tillhouse.queries import discover_queries
from tillhouse.session import checkpoint, run_concurrently, scratch_table
from tillhouse.sources.table import Table

QUERIES = discover_queries()


@pytest.fixture
def small_is_large(configure):
    """Disable auto-broadcast and lower the AQE size thresholds so that small test data triggers skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def busy_rows(spark):
    return spark.range(0, 120_000, numPartitions=8).selectExpr(
        "id AS at", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def watch_plans(spark, monkeypatch):
    """Reject Cartesian or nested-loop joins, Python UDFs and single-partition sorts, even in intermediate plans."""

    def assert_scalable(df):
        plan = physical_plan(df)
        assert not re.search(
            r"Cartesian|NestedLoop|EvalPython|Sort .*\n.*Exchange SinglePartition", plan
        ), plan

    def patch_with_plan_check(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            assert_scalable(get_df(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_plan_check(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "save"):
        patch_with_plan_check(DataFrameWriter, method_name, lambda writer: writer._df)
    return assert_scalable


@pytest.mark.usefixtures("like_a_cluster")
def test_queries_avoid_cartesian_joins_and_single_partition_sorts(
    spark, configure, small_shop, watch_plans
):
    configure({"spark.sql.shuffle.partitions": "2"})
    run_concurrently(
        spark,
        [
            lambda query=query: watch_plans(query(spark, small_shop))
            for query in QUERIES.values()
        ],
    )


@pytest.mark.usefixtures("watch_plans")
def test_plan_check_covers_checkpoints_and_writes(spark, tmp_path, busy_rows):
    cross_joined_df = busy_rows.crossJoin(busy_rows.toDF("other_at", "other_key"))
    ranked_df = busy_rows.withColumn("place", row_number().over(Window.orderBy("key")))
    for materialize in (checkpoint, scratch_table, Table(spark, str(tmp_path)).append):
        for df in (cross_joined_df, ranked_df):
            with pytest.raises(AssertionError):
                materialize(df)


def test_latest_record_selection_uses_partial_window_limit_and_column_pruning(
    spark, configure, sample_shop
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(QUERIES["category_order_totals"](spark, sample_shop))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    expected_fields = {
        "order_id",
        "order_uuid",
        "created_at",
        "total_amount",
        "order_items",
        "category",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_fields


@pytest.mark.usefixtures("small_is_large")
def test_lookup_join_splits_skewed_partition(busy_rows):
    joined_df = join_lookup(
        busy_rows, busy_rows.groupBy("key").agg(F.min("at").alias("first")), ["key"]
    )
    assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.usefixtures("small_is_large")
def test_as_of_join_splits_skewed_partition(spark, busy_rows):
    versions_df = spark.range(120_000).selectExpr(
        "id AS key", "0 AS effective_from", "int(NULL) AS effective_to", "id"
    )
    joined_df = AsOfLookup(versions_df, "key", ["id"]).join(busy_rows, "at")
    assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in physical_plan(joined_df)
