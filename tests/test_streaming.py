"""Test that streaming results are unaffected by batch boundaries, duplicate delivery, and replay after failure."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import generate_edge_case_records
from tests.small_shop import TODAY
from tests.support import (
    assert_same_rows,
    collect_dicts,
    payment,
    query_raw_zone,
    record,
    collect_tuples,
    unreadable,
    write_records,
)
from tillhouse.plain_sql import statement
from tillhouse.plans.shop import RawShop
from tillhouse.plans.star import DIM_CUSTOMERS
from tillhouse.session import run_concurrently
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.sources.raw import RawZone
from tillhouse.sources.table import Table, read_table
from tillhouse.streaming.gateways import (
    failure_rate_stream,
    read_failure_rates,
    read_settlements,
    settlement_stream,
)
from tillhouse.streaming.order_watch import (
    alert_stream,
    match_stream,
    read_alerts,
    read_matches,
)
from tillhouse.streaming.replay import read_raw_stream
from tillhouse.streaming.warehouse import (
    build_clean_stream,
    dimension_stream,
    build_payment_fact_stream,
    read_cleaned,
    stream_customer_dimension,
)


class StreamHarness:
    """Write input files for a streaming job and run it until all available data is processed."""

    def __init__(self, spark, folder, entities, job):
        self.spark = spark
        self.folder = folder
        self.entities = entities
        self.job = job
        self.target = f"{folder}/target"
        self.deliveries = 0

    def deliver(self, *records_per_entity):
        self.deliveries += 1
        for entity, records in zip(self.entities, records_per_entity):
            write_records(
                self.folder / entity.name / f"{self.deliveries}.parquet",
                entity,
                records,
            )
        self.resume()

    def resume(self):
        streams = [
            read_raw_stream(self.spark, entity, f"{self.folder}/{entity.name}")
            for entity in self.entities
        ]
        self.job(*streams, self.target).trigger(
            availableNow=True
        ).start().awaitTermination()


def streaming_jobs(spark, raw_dir):
    """Return each job's input entities, stream builder and result reader, keyed by its reference SQL query name."""

    def build_payment_fact(payments_df, target):
        return build_payment_fact_stream(
            payments_df,
            RawShop(RawZone(spark, raw_dir), TODAY).versions(DIM_CUSTOMERS),
            target,
        )

    return {
        "stream_clean_orders": (
            [ORDERS],
            lambda df, target: build_clean_stream(df, ORDERS, target, TODAY),
            read_cleaned,
        ),
        "curate_customers": (
            [CUSTOMERS],
            lambda df, target: dimension_stream(df, DIM_CUSTOMERS, target, TODAY),
            read_table,
        ),
        "stream_payment_fact": ([PAYMENTS], build_payment_fact, read_table),
        "stream_gateway_settlement": ([PAYMENTS], settlement_stream, read_settlements),
        "stream_gateway_failure_rate": (
            [PAYMENTS],
            failure_rate_stream,
            read_failure_rates,
        ),
        "stream_order_payment_match": ([ORDERS, PAYMENTS], match_stream, read_matches),
        "stream_payment_alerts": ([PAYMENTS], alert_stream, read_alerts),
    }


@pytest.fixture(scope="module")
def after_trouble(spark, odd_shop, tmp_path_factory):
    """Return a future of each job's result after its second batch fails between writes and is then redelivered."""
    failing_targets = set()
    original_append = Table.append

    def append_then_fail(table, *args, **kwargs):
        original_append(table, *args, **kwargs)
        if table.path.startswith(tuple(failing_targets)):
            raise InterruptedError("stopped by the test")

    def run_with_failure(folder, entities, job, read):
        harness = StreamHarness(spark, folder, entities, job)
        inputs = [
            sorted(
                generate_edge_case_records()[entity.name],
                key=lambda row: row["landed_at"],
            )
            for entity in entities
        ]
        harness.deliver(*[records[:250] for records in inputs])
        failing_targets.add(harness.target)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            harness.deliver(*[records[250:] for records in inputs])
        failing_targets.remove(harness.target)
        harness.resume()
        harness.deliver(*[records[200:] for records in inputs])
        return collect_dicts(read(spark, harness.target))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(Table, "append", append_then_fail)
        jobs = streaming_jobs(spark, odd_shop)
        return {
            name: pool.submit(run_with_failure, tmp_path_factory.mktemp(name), *job)
            for name, job in jobs.items()
        }


@pytest.mark.parametrize("shop", ["sample_shop", "empty_shop"])
def test_streamed_dimension_matches_initial_load_except_surrogate_keys(
    spark, request, shop
):
    raw_dir = request.getfixturevalue(shop)
    result = collect_dicts(stream_customer_dimension(spark, raw_dir))
    assert sorted(row.pop("sk_customer") for row in result) == list(
        range(1, len(result) + 1)
    )
    columns = "customer_uuid, customer_id, full_address, effective_from, effective_to, is_active"
    assert_same_rows(
        result,
        query_raw_zone(
            raw_dir, f"SELECT {columns} FROM ({statement('curate_customers')})"
        ),
    )


def test_newer_payment_record_retracts_earlier_settlement(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, [PAYMENTS], settlement_stream)
    harness.deliver(
        [
            payment(
                1,
                "2024-05-01 10:00:00",
                payment_status="success",
                order_amount=9.0,
                transaction_fee=1.0,
            )
        ]
    )
    assert collect_tuples(
        read_settlements(spark, harness.target), "payment_count", "payout_amount"
    ) == [(1, 8)]
    harness.deliver([payment(1, "2024-05-02 10:00:00", payment_status="failed")])
    assert read_settlements(spark, harness.target).isEmpty()


@pytest.mark.parametrize(
    ("job", "read", "column"),
    [
        (settlement_stream, read_settlements, "payment_count"),
        (failure_rate_stream, read_failure_rates, "event_count"),
    ],
)
def test_totals_are_correct_after_restart_with_new_checkpoint(
    spark, tmp_path, job, read, column
):
    harness = StreamHarness(spark, tmp_path, [PAYMENTS], job)
    harness.deliver([payment(1, "2024-05-01 10:00:00", payment_status="success")])
    harness.job = lambda *args: job(*args).option(
        "checkpointLocation", f"{tmp_path}/new_progress"
    )
    harness.deliver([payment(2, "2024-05-01 10:00:00", payment_status="success")])
    assert set(collect_tuples(read(spark, harness.target), column)) == {(2,)}


def test_micro_batch_skips_files_of_other_id_ranges(spark, tmp_path, small_shop):
    def build_records(entities, timestamp, *ids):
        paid_fields = {"payment_status": "success", "payment_date": timestamp[:10]}
        return [
            [
                record(entity, key, timestamp, **{"order_id": key, **paid_fields})
                for key in ids
            ]
            for entity in entities
        ]

    def run_job(name, entities, job, read):
        harness = StreamHarness(spark, tmp_path / name, entities, job)
        harness.deliver(
            *build_records(entities, "2024-05-02 10:00:00", 1, 7 << 22, 9 << 22)
        )
        with unreadable(*Path(harness.target).rglob("[pr]*22-7.*.parquet")):
            harness.deliver(
                *build_records(entities, "2024-05-01 10:00:00", 1, 2, 9 << 22)
            )
        read(spark, harness.target).count()

    jobs = streaming_jobs(spark, small_shop)
    run_concurrently(
        spark, [lambda name=name: run_job(name, *jobs[name]) for name in jobs]
    )


def test_records_beyond_allowed_lateness_go_to_side_output(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, [PAYMENTS], failure_rate_stream)
    landed_at = datetime(2024, 5, 4, 10)
    harness.deliver([payment(1, "2031-01-01 00:00:00", landed_at=datetime(2024, 5, 1))])
    harness.deliver([payment(2, "2024-05-01 10:00:00", landed_at=landed_at)])
    harness.deliver([payment(3, "2024-05-01 09:59:59", landed_at=landed_at)])
    assert collect_tuples(
        read_table(spark, f"{harness.target}/too_late"), "payment_id"
    ) == [(3,)]
    assert (
        collect_tuples(read_failure_rates(spark, harness.target), "event_count")
        == [(1,)] * 8
    )


def test_alert_is_raised_in_first_batch_that_exceeds_limit(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, [PAYMENTS], alert_stream)
    alerts = []
    for payment_id, day in [(1, 5), (2, 9), (3, 1)]:
        harness.deliver(
            [
                payment(
                    payment_id,
                    f"2024-05-0{day} 00:00:00",
                    order_id=7,
                    payment_status="success",
                )
            ]
        )
        alerts.append(
            collect_tuples(
                read_alerts(spark, harness.target),
                "payment_count",
                "reached_at",
                "raised_in_batch",
            )
        )
    assert alerts == [
        [],
        [(2, datetime(2024, 5, 9), 1)],
        [(3, datetime(2024, 5, 5), 1)],
    ]
