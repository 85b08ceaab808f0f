"""Tests that key-based operations avoid unnecessary shuffles and still return correct rows."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_customer,
    create_df,
    order,
    physical_plan,
    make_product,
    count_shuffles_with_column,
    collect_tuples,
    write_raw_zone,
)
from tillhouse.operators.as_of import AsOfLookup
from tillhouse.operators.merge import insert_new, update
from tillhouse.operators.ordered import join_in_order
from tillhouse.operators.records import count_distinct_ids
from tillhouse.plans import curation
from tillhouse.plans.backfills import backfill
from tillhouse.plans.first_loads import first_load
from tillhouse.plans.star import (
    DIM_CUSTOMERS,
    FACT_ORDER_ITEMS,
    FACT_PAYMENTS,
    STAR_TABLES,
)
from tillhouse.sources.entities import CUSTOMERS
from tillhouse.sources.table import Table


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def warehouse(spark, small_shop):
    return first_load(spark, small_shop, *STAR_TABLES)


@pytest.fixture
def shuffles(monkeypatch):
    """Return a function that counts the shuffles containing a column across all Parquet writes in the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda column: sum(
        count_shuffles_with_column(df, column) for df in written_dfs
    )


@pytest.mark.parametrize(
    "ids",
    [[], [None], [*range(-130, 130), 63, 63, None, 5_000_000_001, 2**63 - 1, -(2**63)]],
)
def test_distinct_id_count_is_exact_across_bigint_range(spark, ids):
    df = create_df(spark, "id bigint", [(value,) for value in ids])
    assert collect_tuples(count_distinct_ids(df, "id", "ids")) == [
        (len(set(ids) - {None}),)
    ]


def test_control_totals_do_not_aggregate_per_id(warehouse):
    agg_lines = [
        line
        for line in physical_plan(warehouse.control_totals()).splitlines()
        if "max(created_at" in line
    ]
    assert agg_lines and all("keys=[]" in line for line in agg_lines)


def test_small_files_are_packed_into_one_read_partition(spark, tmp_path, configure):
    configure({"spark.sql.files.minPartitionNum": "1"})
    table = Table(spark, str(tmp_path), ["month"])
    table.append(spark.range(36).selectExpr("id", "int(id) AS month"))
    assert collect_tuples(table.read().selectExpr("id", "spark_partition_id()")) == [
        (row_id, 0) for row_id in range(36)
    ]


def test_update_shuffles_changed_rows_once(spark, tmp_path, shuffles):
    table = Table(spark, str(tmp_path), ["month"])
    rows = [(1, "a", 10, 1), (1, "b", 11, 2), (2, "c", 20, 1), (None, "d", 30, None)]
    table.append(
        create_df(spark, "id bigint, note string, amount int, month int", rows),
        gather=False,
    )
    update(
        table,
        create_df(spark, "id bigint, amount int", [(1, None), (None, 31), (9, 90)]),
        ["id"],
    )
    assert shuffles("note") == 1
    assert collect_tuples(table.read()) == [
        (None, "d", 31, None),
        (1, "a", None, 1),
        (1, "b", None, 2),
        (2, "c", 20, 1),
    ]


def test_current_customers_are_flagged_without_joining_on_uuid(
    spark, tmp_path, shuffles
):
    older, tied, latest = (
        make_customer(1, f"2024-0{month}-01 08:00:00") for month in (1, 2, 2)
    )
    raw_dir = write_raw_zone(tmp_path, customers=[latest, older, latest, tied, latest])
    cleaned_df = first_load(spark, raw_dir, CUSTOMERS).read(CUSTOMERS)
    # One shuffle each to deduplicate, find the latest record and repartition this small dataset for writing.
    assert shuffles("customer_uuid") == 3
    assert [
        is_current
        for _, is_current in collect_tuples(cleaned_df, "customer_uuid", "is_current")
    ] == [False, False, True]


def test_surrogate_keys_are_joined_back_to_payments_by_id_only(
    spark, tmp_path, monkeypatch, warehouse
):
    joined_columns = []

    def spy_join(df, values_df, keys):
        joined_columns.extend(values_df.columns)
        return join_in_order(df, values_df, keys)

    monkeypatch.setattr(curation, "join_in_order", spy_join)
    source_paths = warehouse.path(FACT_PAYMENTS.entity), warehouse.path(DIM_CUSTOMERS)
    assert curation.load_fact(
        spark, FACT_PAYMENTS, *source_paths, str(tmp_path)
    ).loaded_rows
    assert joined_columns == [
        "payment_year",
        "payment_month",
        "payment_id",
        "sk_customer",
    ]


def test_initial_dimension_load_joins_periods_without_uuids(
    spark, tmp_path, warehouse, shuffles
):
    curation.load_dimension(
        spark, DIM_CUSTOMERS, warehouse.path(CUSTOMERS), str(tmp_path)
    )
    assert shuffles("customer_uuid") == shuffles("email") == 1
    dimension_df = Table(spark, str(tmp_path)).read()
    source_df = warehouse.read(CUSTOMERS)
    assert set(dimension_df.columns) - set(source_df.columns) == {
        "sk_customer",
        "effective_to",
        "source_is_active",
    }
    numbered_rows = enumerate(collect_tuples(source_df, *DIM_CUSTOMERS.layout.order), 1)
    assert collect_tuples(dimension_df, "sk_customer", *DIM_CUSTOMERS.layout.order) == [
        (key, *row) for key, row in numbered_rows
    ]


def test_as_of_lookup_isolates_long_histories_without_shuffling_short_ones(
    spark, shuffles
):
    periods = [(1, start, start + 1, start) for start in range(9)] + [(2, 0, None, 99)]
    versions_df = create_df(
        spark, "key int, effective_from int, effective_to int, version int", periods
    )
    lookup = AsOfLookup(versions_df, "key", ["version"], era_size=4)
    assert shuffles("_start") == 0
    facts_df = create_df(spark, "key int, at int", [(1, 0), (1, 8), (1, 9), (2, 5)])
    assert collect_tuples(lookup.join(facts_df, "at")) == [
        (1, 0, 0),
        (1, 8, 8),
        (2, 5, 99),
    ]


def test_withdrawn_orders_are_detected_in_one_shuffle(spark, tmp_path, monkeypatch):
    shuffle_counts = []

    def spy_insert(table, df, *args):
        shuffle_counts.append(
            count_shuffles_with_column(df, "created_at")
            + count_shuffles_with_column(df, "_other_created_at")
        )
        insert_new(table, df, *args)

    monkeypatch.setattr(curation, "insert_new", spy_insert)
    items = [{"product_id": 1}] * 3
    march = "2024-03-01 08:00:00"
    august = "2024-08-01 08:00:00"
    orders = [
        order(1, march, order_items=items),
        order(1, august, order_items=[]),
        order(2, august, order_items=items),
    ]
    raw_dir = write_raw_zone(
        tmp_path, products=[make_product(1, "2024-01-01 08:00:00")], orders=orders
    )
    backfilled = backfill(spark, raw_dir, date(2024, 7, 1), FACT_ORDER_ITEMS)
    assert shuffle_counts == [1]
    assert collect_tuples(
        backfilled.current(FACT_ORDER_ITEMS), "order_id", "line_no"
    ) == [(2, 1), (2, 2), (2, 3)]
