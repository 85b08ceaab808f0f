"""End-to-end CLI tests, from file ingestion to query results."""

import json

import pytest

from tests.small_shop import build_sample_records
from tests.support import collect_tuples
from tillhouse.cli import main
from tillhouse.streaming.order_watch import read_matches


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` in the command line to ``tmp_path/name``."""
    return lambda line, *extra_args: main(
        [*(arg.replace("@", f"{tmp_path}/") for arg in line.split()), *extra_args]
    )


def test_runs_pipeline_from_uploads_to_reports(spark, tmp_path, command, capsys):
    for name, records in build_sample_records().items():
        (tmp_path / "uploads" / name).mkdir(parents=True)
        for i, record in enumerate(records):
            path = (
                tmp_path
                / "uploads"
                / name
                / f"{name}_batch_{i}_{record.pop('landed_at'):%Y%m%d_%H%M%S}.json"
            )
            path.write_text(json.dumps([record]))

    command("intake @uploads @raw")
    command("run @raw @warehouse --today 2025-01-01 --stages facts clean dimensions")
    command("repair @raw @warehouse --today 2025-01-01")
    command("query category_sales @warehouse --output @sales")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/sales"), "category", "total_revenue"
    ) == [("garden", 10)]
    command(
        "sql @warehouse",
        "SELECT address FROM current_orders JOIN customers USING (sk_customer)",
    )
    assert "3 Yard" in capsys.readouterr().out
    command("stream order-payments @raw @matches")
    assert collect_tuples(
        read_matches(spark, f"{tmp_path}/matches").filter("outcome <> 'unpaid'"),
        "order_id",
    ) == [(11,)]


def test_standalone_jobs_accept_explicit_paths(spark, tmp_path, command, small_shop):
    command(f"clean products {small_shop}/raw_products.parquet @products")
    command(f"clean orders {small_shop}/raw_orders.parquet @orders")
    command("dimension products @products @versions")
    command("fact order_items @orders @versions @items --keep-unmatched")
    order_items_df = spark.read.parquet(f"{tmp_path}/items").filter("order_id = 14")
    assert collect_tuples(order_items_df, "line_no", "sk_product") == [
        (1, None),
        (2, 2),
    ]

    command(
        "history @orders @states order_id created_at order_uuid --partition-by order_status"
    )
    history_df = spark.read.parquet(f"{tmp_path}/states").filter("order_id = 11")
    assert collect_tuples(history_df, "sk_order_id", "order_status", "is_active") == [
        (1, "pending", False),
        (2, "completed", True),
    ]


def test_export_writes_selected_formats(tmp_path, command, small_shop):
    command(f"export customers {small_shop} @export --formats csv --records-per-file 2")
    assert [path.parent.name for path in tmp_path.glob("export/*/part-*")] == [
        "csv",
        "csv",
    ]


def test_lists_query_descriptions_and_rejects_unknown_query(command, capsys):
    command("list")
    assert (
        "unpaid_orders: The current orders that have no successful payment."
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit):
        command("query no_such_report @raw")
