"""Test full-row shuffle counts and result correctness of warehouse jobs with broadcast joins disabled."""

import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.small_shop import AUGUST, JULY, TODAY, build_sample_records
from tests.support import count_shuffles_with_column, collect_tuples, write_raw_zone
from tillhouse.plans.backfills import backfill
from tillhouse.plans.erasure import erase_accounts
from tillhouse.plans.repair import add_late_facts, add_late_versions, rekey_fact
from tillhouse.plans.serving import compute_load_funnel
from tillhouse.plans.star import (
    DIM_CUSTOMERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    STAR_TABLES,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import places
from tillhouse.sources.entities import CUSTOMERS, ORDERS
from tillhouse.sources.raw import RawZone

# Jobs only pass these columns through, so a shuffle that includes one of them is a full-row shuffle.
PAYLOAD_COLUMNS = (
    "customer_lifetime_value",
    "description",
    "tracking_number",
    "payment_gateway",
    "brand",
    "order_items",
)


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def writes():
    """Record the path and full-row shuffle count of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        recorded_writes.append(
            (
                path,
                max(
                    count_shuffles_with_column(writer._df, column)
                    for column in PAYLOAD_COLUMNS
                ),
            )
        )
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(places, "FEW_ROWS", 0)
        yield recorded_writes


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    """Write the sample data with a duplicate order, a late-arriving order, and a closed account."""
    records = build_sample_records()
    first_order = records["orders"][0]
    records["orders"] += [
        first_order,
        {**first_order, "order_id": 15, "order_uuid": "late", "landed_at": AUGUST},
    ]
    records["customers"][3] |= {"is_active": False, "last_login_date": "2024-04-01"}
    return write_raw_zone(tmp_path_factory.mktemp("raw"), **records)


@pytest.fixture(scope="module")
def loaded_twice(spark, raw_dir, writes):
    return backfill(spark, raw_dir, JULY, *STAR_TABLES)


@pytest.fixture
def warehouse(spark, tmp_path, loaded_twice):
    return Warehouse(spark, shutil.copytree(loaded_twice.base, f"{tmp_path}/copy"))


def get_shuffles_per_load(writes, warehouse, table):
    return [
        shuffles
        for path, shuffles in writes
        if path.startswith(f"{warehouse.path(table)}/_loads/")
    ]


def test_late_fact_recovery_shuffles_rows_once(writes, warehouse):
    assert add_late_facts(warehouse, FACT_ORDERS).loaded_rows == 1
    assert get_shuffles_per_load(writes, warehouse, FACT_ORDERS) == [1]
    assert collect_tuples(
        warehouse.read(FACT_ORDERS).filter("load_no = 3"), "order_id", "sk_customer"
    ) == [(15, 1)]


def test_cleaning_drops_duplicate_and_existing_records_without_full_row_shuffle(
    writes, loaded_twice
):
    assert get_shuffles_per_load(writes, loaded_twice, ORDERS) == [0, 0]
    loaded_orders = collect_tuples(loaded_twice.read(ORDERS), "load_no", "order_id")
    assert loaded_orders == [(1, 11), (1, 12), (1, 13), (2, 11), (2, 14), (2, 15)]


def test_current_customers_are_flagged_without_full_row_shuffle(writes, loaded_twice):
    assert get_shuffles_per_load(writes, loaded_twice, CUSTOMERS) == [0, 0]
    flags = collect_tuples(loaded_twice.read(CUSTOMERS), "address", "is_current")
    assert flags == [
        (None, True),
        ("1 Quay", True),
        ("2 Lane", False),
        ("3 Yard", True),
    ]


def test_initial_dimension_load_shuffles_once(writes, loaded_twice):
    assert get_shuffles_per_load(writes, loaded_twice, DIM_CUSTOMERS)[0] == 1


def test_each_load_shuffles_orders_once(writes, loaded_twice):
    assert get_shuffles_per_load(writes, loaded_twice, FACT_ORDERS) == [1, 1]


def test_each_load_shuffles_payments_once(writes, loaded_twice):
    assert get_shuffles_per_load(writes, loaded_twice, FACT_PAYMENTS) == [1, 1]


def test_each_load_shuffles_order_items_once_and_keeps_repeated_products(
    writes, loaded_twice
):
    assert get_shuffles_per_load(writes, loaded_twice, FACT_ORDER_ITEMS) == [1, 1]
    items_df = loaded_twice.read(FACT_ORDER_ITEMS).filter("order_id = 12")
    assert collect_tuples(items_df, "line_no", "sk_product") == [(1, 1), (2, 1)]


def test_erasure_rewrites_files_without_full_row_shuffle(writes, warehouse):
    erase_accounts(warehouse, date(2026, 1, 1))
    assert (
        get_shuffles_per_load(writes, warehouse, CUSTOMERS)
        == get_shuffles_per_load(writes, warehouse, DIM_CUSTOMERS)
        == [0]
    )
    assert collect_tuples(
        warehouse.read(CUSTOMERS).filter("email IS NULL"), "customer_id"
    ) == [(2,)]


def test_load_funnel_counts_order_items_without_shuffling_them(loaded_twice):
    funnel_df = compute_load_funnel(loaded_twice)
    assert count_shuffles_with_column(funnel_df, "order_items") == 0
    assert (
        dict(collect_tuples(funnel_df, "table_name", "candidate_rows"))[
            "fact_order_items"
        ]
        == 7
    )


def test_rekeying_copies_unchanged_rows_without_shuffling_them(
    spark, raw_dir, warehouse
):
    add_late_versions(warehouse, DIM_CUSTOMERS, RawZone(spark, raw_dir), TODAY)
    table = warehouse.open(FACT_ORDERS)
    table.overwrite(table.read())
    rekey_fact(warehouse, FACT_ORDERS)
    unchanged, rekeyed = collect_tuples(
        table.read().filter("order_id = 11"), "sk_customer", "_metadata.file_name"
    )
    assert (unchanged[0], rekeyed[0]) == (4, 5) and unchanged[1] != rekeyed[1]
