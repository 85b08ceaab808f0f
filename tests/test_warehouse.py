"""Test the nightly pipeline and related jobs: reporting, idempotency, failure handling, repair and serving."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.small_shop import AUGUST, JULY, TODAY, build_sample_records
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_dicts,
    order,
    payment,
    collect_tuples,
    write_raw_zone,
)
from tillhouse.plans.curation import (
    DimensionReport,
    FactReport,
    load_dimension,
    load_fact,
    read_status_counts,
)
from tillhouse.plans.erasure import erase_accounts
from tillhouse.plans.repair import (
    add_late_versions,
    recover_late_facts,
    rekey_fact,
    repair_warehouse,
)
from tillhouse.plans.serving import (
    create_star_views,
    preview_table,
    register_star_tables,
    count_rows_per_partition,
    show_star_tables,
    list_star_partitions,
    sync_star_partitions,
)
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import DIM_CUSTOMERS, FACT_ORDERS, FACT_PAYMENTS, STAR_TABLES
from tillhouse.plans.warehouse import Warehouse, run_warehouse
from tillhouse.queries import discover_queries, supports_warehouse, run_query
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import list_partitions, register_table, sync_partitions
from tillhouse.sources.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS
from tillhouse.sources.raw import Landed, RawZone
from tillhouse.sources.table import read_table


@pytest.fixture(scope="module")
def warehouse(spark, small_shop, tmp_path_factory):
    return run_warehouse(
        spark, small_shop, str(tmp_path_factory.mktemp("warehouse")), TODAY
    )


def list_table_files(warehouse):
    return {
        table: list_data_files(warehouse.path(table))
        for table in ENTITIES + STAR_TABLES
    }


def test_tables_preserve_source_columns(warehouse):
    columns = {
        table: set(warehouse.read(table).columns) for table in ENTITIES + STAR_TABLES
    }
    assert all(set(entity.schema.names) <= columns[entity] for entity in ENTITIES)
    assert (
        {"effective_from", "ingestion_timestamp"}
        <= columns[CUSTOMERS]
        <= columns[DIM_CUSTOMERS]
    )
    assert columns[ORDERS] - columns[FACT_ORDERS] == {"order_items"}
    assert columns[PAYMENTS] - columns[FACT_PAYMENTS] == {"payment_metadata"}


def test_quality_findings_are_stored_without_dropping_rows(spark, warehouse):
    quality_dir = f"{warehouse.base}/quality"
    assert collect_tuples(
        read_table(spark, f"{quality_dir}/findings/customers"), "customer_id"
    ) == [(2,)]
    assert collect_tuples(
        read_table(spark, f"{quality_dir}/rule_counts/customers")
    ) == [("email_without_at", 1, TODAY)]
    assert collect_tuples(
        read_table(spark, f"{quality_dir}/star_checks").filter("NOT passed")
    ) == [("item_without_order", 1, False, TODAY)]
    assert warehouse.read(CUSTOMERS).count() == 4


def test_rerun_is_idempotent(spark, warehouse, small_shop):
    files_before = list_table_files(warehouse)
    warehouse.run(RawZone(spark, small_shop), TODAY)
    assert list_table_files(warehouse) == files_before
    assert (
        read_table(spark, f"{warehouse.base}/quality/rule_counts/customers").count()
        == 1
    )


def test_incremental_cleaning_inserts_late_records_and_skips_existing_ones(
    spark, tmp_path, small_shop
):
    warehouse = Warehouse(spark, str(tmp_path))
    windows = [
        Landed(before=JULY),
        Landed(since=date(2024, 4, 1)),
        Landed(since=JULY),
        Landed(since=TODAY),
    ]
    insert_counts = [
        warehouse.clean(RawZone(spark, small_shop, window), TODAY, [CUSTOMERS])[
            "customers"
        ]
        for window in windows
    ]
    assert insert_counts == [2, 2, 0, 0]


def test_empty_input_is_reported_as_invalid(spark, tmp_path, empty_shop):
    Warehouse(spark, str(tmp_path)).validate(
        RawZone(spark, empty_shop), TODAY, [ORDERS]
    )
    assert collect_tuples(
        read_table(spark, f"{tmp_path}/quality/rule_counts/orders")
    ) == [("empty_input", 1, TODAY)]


def test_loads_report_row_counts(spark, tmp_path, warehouse):
    def run_fact_load(fact, target, **options):
        source_paths = warehouse.path(fact.entity), warehouse.path(DIM_CUSTOMERS)
        return load_fact(spark, fact, *source_paths, f"{tmp_path}/{target}", **options)

    report = load_dimension(
        spark, DIM_CUSTOMERS, warehouse.path(CUSTOMERS), f"{tmp_path}/customers"
    )
    assert report == DimensionReport(total_rows=4, active_rows=2, active_percent=50)
    partition_counts = {
        "payment_year=2024/payment_month=3": 1,
        "payment_year=2024/payment_month=7": 1,
    }
    assert run_fact_load(FACT_PAYMENTS, "payments") == FactReport(
        2, 0, partition_counts
    )
    status_counts_df = read_status_counts(spark, f"{tmp_path}/payments")
    assert collect_tuples(status_counts_df, "payment_status", "row_count") == [
        ("failed", 1),
        ("success", 1),
    ]
    assert run_fact_load(FACT_ORDERS, "matched").dropped_rows == 1
    assert run_fact_load(FACT_ORDERS, "all", keep_unmatched=True).dropped_rows == 0
    assert collect_tuples(
        read_table(spark, f"{tmp_path}/all").filter("sk_customer IS NULL"), "order_id"
    ) == [(13,)]


@pytest.mark.parametrize(
    ("source", "target"),
    [("", "/data/b"), ("/data/a", None), ("/data/a/", "file:/data/a")],
)
def test_missing_or_identical_paths_are_rejected(spark, source, target):
    with pytest.raises(ValueError, match="path"):
        load_dimension(spark, DIM_CUSTOMERS, source, target)
    with pytest.raises(ValueError, match="path"):
        load_fact(spark, FACT_ORDERS, source, "/data/dimension", target)


def test_status_counts_are_complete_at_high_cardinality(spark, tmp_path):
    payments = [
        payment(
            n, "2024-05-01 10:00:00", customer_id=1, payment_status=f"code {n % 70}"
        )
        for n in range(90)
    ]
    raw_dir = write_raw_zone(
        tmp_path / "raw",
        customers=build_sample_records()["customers"],
        payments=payments,
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.load(RawZone(spark, raw_dir), TODAY, [FACT_PAYMENTS])
    counts = [
        row["row_count"]
        for row in collect_dicts(
            read_status_counts(spark, warehouse.path(FACT_PAYMENTS))
        )
    ]
    assert (len(counts), sum(counts)) == (70, 90)


@pytest.fixture(scope="module")
def loaded_twice(spark, tmp_path_factory):
    """Return the raw zone path, the warehouse after two loads, and the first load's customer files and partitions.

    Between loads, order 12 loses its line items, order 16 is left with only an unknown product, and order 17
    changes to an unknown customer.
    """
    records = build_sample_records()
    base_dir = tmp_path_factory.mktemp("twice")
    records["customers"][1] |= {
        "created_at": "2024-01-06 10:00:00",
        "landed_at": datetime(2024, 1, 7),
    }
    records["customers"][3] |= {"is_active": False, "last_login_date": "2024-04-01"}
    records["products"][1] |= {"last_updated": "2024-12-01 00:00:00"}
    order_fields = {
        name: records["orders"][2][name]
        for name in ("customer_id", "order_status", "total_amount", "order_items")
    }
    order_fields["delivery_address"] = "9 Made-up Road"
    changes = {
        12: {"order_items": []},
        16: {"order_items": [{"product_id": 99}]},
        17: {"customer_id": 99},
    }
    for order_id, change in changes.items():
        records["orders"].append(order(order_id, "2024-04-20 10:00:00", **order_fields))
        records["orders"].append(
            order(order_id, "2024-08-02 10:00:00", **order_fields | change)
        )
    raw_dir = write_raw_zone(base_dir / "raw", **records)
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")

    warehouse.load(RawZone(spark, raw_dir, Landed(before=JULY)), JULY, STAR_TABLES)
    register_star_tables(warehouse, "twice")
    first_load_state = list_data_files(
        warehouse.path(DIM_CUSTOMERS)
    ), list_star_partitions(spark, "twice")
    warehouse.load(RawZone(spark, raw_dir), TODAY, STAR_TABLES)
    return raw_dir, warehouse, *first_load_state


def test_reports_reflect_removed_order_items_and_later_as_of_date(spark, loaded_twice):
    raw_dir, warehouse, *_ = loaded_twice
    query_names = """
        category_sales category_sales_restated gross_margin_as_sold item_catalog_audit product_catalog_flags
        quality_flag_summary customer_order_history
    """

    def make_comparison(name):
        locations = warehouse.base, raw_dir
        return lambda: assert_same_rows(
            *(
                collect_dicts(run_query(spark, name, path, date(2026, 1, 1)))
                for path in locations
            )
        )

    run_concurrently(spark, [make_comparison(name) for name in query_names.split()])
    create_star_views(warehouse)
    assert collect_tuples(spark.table("current_order_items"), "order_id") == [
        (11,),
        (13,),
        (14,),
        (17,),
        (17,),
    ]


def test_second_load_does_not_rewrite_files_of_closed_versions(spark, loaded_twice):
    _, warehouse, first_load_files, _ = loaded_twice
    january_files = {name for name in first_load_files if "month=1/" in name}
    (unchanged_file,) = january_files & list_data_files(warehouse.path(DIM_CUSTOMERS))
    assert len(january_files) == 2
    assert collect_tuples(
        spark.read.parquet(f"{warehouse.path(DIM_CUSTOMERS)}/{unchanged_file}"),
        "address",
    ) == [("1 Quay",)]


def test_recovery_without_late_facts_reports_counts_and_writes_nothing(loaded_twice):
    warehouse = loaded_twice[1]
    files_before = list_table_files(warehouse)
    reports = recover_late_facts(warehouse)
    assert [
        (report.loaded_rows, report.dropped_rows) for report in reports.values()
    ] == [(0, 2), (0, 2), (0, 0)]
    assert list_table_files(warehouse) == files_before


def test_erasure_uses_as_of_date_and_persists_after_reload(
    spark, tmp_path, loaded_twice
):
    warehouse = Warehouse(
        spark, shutil.copytree(loaded_twice[1].base, f"{tmp_path}/copy")
    )
    assert erase_accounts(warehouse, TODAY).isEmpty()
    assert collect_tuples(
        erase_accounts(warehouse, date(2026, 1, 1)), "customer_id"
    ) == [(2,)]
    with_address_df = warehouse.read(FACT_ORDERS).filter("delivery_address IS NOT NULL")
    assert with_address_df.isEmpty() and collect_tuples(
        warehouse.read(DIM_CUSTOMERS).filter("email IS NULL"), "customer_id"
    ) == [(2,)]

    files_before = list_table_files(warehouse)
    warehouse.load(RawZone(spark, loaded_twice[0]), TODAY, STAR_TABLES)
    erase_accounts(warehouse, date(2026, 1, 1))
    assert list_table_files(warehouse) == files_before


def test_sync_star_partitions_adds_new_and_drops_removed_partitions(
    spark, tmp_path, loaded_twice
):
    def get_order_partitions(partitions_df):
        return collect_tuples(
            partitions_df.filter("table_name = 'orders'"),
            "partition_year",
            "partition_month",
        )

    assert (
        get_order_partitions(loaded_twice[3])
        == get_order_partitions(list_star_partitions(spark, "twice"))
        == [(2024, 3), (2024, 4)]
    )
    sync_star_partitions(spark, "twice")
    assert get_order_partitions(list_star_partitions(spark, "twice")) == [
        (None, None),
        (2024, 3),
        (2024, 4),
        (2024, 8),
    ]

    warehouse = Warehouse(
        spark, shutil.copytree(loaded_twice[1].base, f"{tmp_path}/copy")
    )
    register_star_tables(warehouse, "retired")
    warehouse.open(FACT_ORDERS).remove_partition(2024, 3)
    sync_star_partitions(spark, "retired")
    assert get_order_partitions(list_star_partitions(spark, "retired")) == [
        (None, None),
        (2024, 4),
        (2024, 8),
    ]


def test_failed_stage_stops_downstream_stages(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_warehouse(spark, f"{tmp_path}/no_raw_zone", f"{tmp_path}/warehouse", TODAY)
    assert not Path(tmp_path, "warehouse", "curated").exists()


def test_interrupted_fact_load_commits_no_rows_and_retry_preserves_surrogate_keys(
    spark, tmp_path, small_shop
):
    def fail_audit(fact, df):
        raise InterruptedError

    warehouse = Warehouse(spark, str(tmp_path))
    full_raw_zone = RawZone(spark, small_shop)
    warehouse.load(
        RawZone(spark, small_shop, Landed(before=JULY)), TODAY, [FACT_ORDERS]
    )
    with pytest.raises(InterruptedError):
        warehouse.load(full_raw_zone, TODAY, [FACT_ORDERS], audit=fail_audit)
    assert collect_tuples(warehouse.read(FACT_ORDERS), "order_id", "sk_customer") == [
        (11, 1),
        (12, 2),
    ]

    dimension_files = list_data_files(warehouse.path(DIM_CUSTOMERS))
    warehouse.load(full_raw_zone, TODAY, [FACT_ORDERS])
    assert list_data_files(warehouse.path(DIM_CUSTOMERS)) == dimension_files
    assert collect_tuples(
        warehouse.read(FACT_ORDERS), "load_no", "order_id", "sk_customer"
    ) == [
        (1, 11, 1),
        (1, 12, 2),
        (2, 11, 4),
        (2, 14, 2),
    ]
    assert collect_tuples(warehouse.current(FACT_ORDERS), "order_id", "load_no") == [
        (11, 2),
        (12, 1),
        (14, 2),
    ]


def test_late_dimension_version_is_inserted_and_fact_is_rekeyed(
    spark, tmp_path, small_shop
):
    warehouse = Warehouse(spark, str(tmp_path))
    full_raw_zone = RawZone(spark, small_shop)
    for raw_zone in (RawZone(spark, small_shop, Landed(before=JULY)), full_raw_zone):
        warehouse.load(raw_zone, TODAY, [FACT_ORDERS])

    add_late_versions(warehouse, DIM_CUSTOMERS, full_raw_zone, TODAY)
    assert collect_tuples(
        rekey_fact(warehouse, FACT_ORDERS), "order_id", "old_key", "new_key"
    ) == [(11, 1, 5)]
    assert collect_tuples(
        warehouse.read(DIM_CUSTOMERS).filter("customer_id = 1"),
        "address",
        "sk_customer",
        "is_active",
    ) == [
        ("1 Quay", 1, False),
        ("2 Lane", 5, False),
        ("3 Yard", 4, True),
    ]


def test_repair_recovers_missing_rows_and_is_idempotent(spark, tmp_path):
    records = build_sample_records()
    records["orders"].append(
        {
            **records["orders"][0],
            "order_id": 15,
            "order_uuid": "late",
            "landed_at": AUGUST,
        }
    )
    raw_dir = write_raw_zone(tmp_path / "raw", **records)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for window in (Landed(before=JULY), Landed()):
        warehouse.load(RawZone(spark, raw_dir, window), TODAY, [FACT_ORDERS])

    def get_addresses(location):
        return collect_tuples(
            open_shop(spark, location).fact(FACT_ORDERS, "address"),
            "order_id",
            "address",
        )

    assert set(get_addresses(raw_dir)) - set(get_addresses(warehouse.base)) == {
        (15, "2 Lane")
    }
    repair_warehouse(warehouse, RawZone(spark, raw_dir), TODAY, [FACT_ORDERS])
    assert get_addresses(warehouse.base) == get_addresses(raw_dir)

    files_before = list_table_files(warehouse)
    repair_warehouse(warehouse, RawZone(spark, raw_dir), TODAY, [FACT_ORDERS])
    assert list_table_files(warehouse) == files_before


def test_register_star_tables_is_idempotent(spark, warehouse):
    register_star_tables(warehouse, "shop")
    initial_counts = collect_tuples(count_rows_per_partition(spark, "shop"))
    register_star_tables(warehouse, "shop")
    assert collect_tuples(count_rows_per_partition(spark, "shop")) == initial_counts
    assert [row[1:] for row in initial_counts if row[0] == "orders"] == [
        (None, None, 1),
        (2024, 3, 1),
        (2024, 4, 1),
    ]


def test_catalog_partitions_sync_with_storage_and_managed_tables_are_not_replaced(
    spark, tmp_path
):
    def write_days(*day_range):
        df = spark.range(*day_range).selectExpr("id", "int(id) AS day")
        df.write.partitionBy("day").parquet(f"{tmp_path}/days", mode="overwrite")

    write_days(1, 3)
    register_table(spark, "days", f"{tmp_path}/days", ["day"])
    write_days(2, 4)
    sync_partitions(spark, "days")
    assert collect_tuples(list_partitions(spark, "days")) == [("day=2",), ("day=3",)]

    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "managed", f"{tmp_path}/days", ["day"])
    assert spark.table("managed").count() == 3


def test_previews_are_sorted_by_id(warehouse, capsys):
    assert [
        row["order_id"] for row in collect_dicts(preview_table(warehouse, FACT_ORDERS))
    ] == [11, 12, 14]
    show_star_tables(warehouse)
    output = capsys.readouterr().out
    assert (
        all(table.table_name in output for table in STAR_TABLES)
        and "sk_product: long" in output
    )


def test_reports_match_between_warehouse_and_raw_zone(spark, tmp_path, odd_shop):
    Warehouse(spark, str(tmp_path)).load(RawZone(spark, odd_shop), TODAY, STAR_TABLES)
    query_names = """
        category_sales category_sales_restated customer_order_history gross_margin_as_sold sales_subtotals
        top_payer_history payment_status_distribution referential_integrity quality_flag_summary order_totals_reconcile
        inventory_cover customer_month_end_snapshots ip_payment_velocity item_catalog_audit
    """

    def make_comparison(query):
        assert supports_warehouse(query)
        return lambda: assert_same_rows(
            collect_dicts(query(spark, str(tmp_path))),
            collect_dicts(query(spark, odd_shop)),
        )

    run_concurrently(
        spark,
        [make_comparison(discover_queries()[name]) for name in query_names.split()],
    )
