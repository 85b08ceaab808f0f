"""Tests for batch ingestion, JSON Lines parsing and exports. The malformed files are synthetic test data."""

import gzip
import json
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.odd_shop import generate_edge_case_uploads
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_dicts,
    query_raw_zone,
    collect_tuples,
    write_records,
)
from tillhouse.plain_sql import statement
from tillhouse.plans.exports import export_records
from tillhouse.plans.intake import admit_uploads, read_raw_batches, validate_raw_batches
from tillhouse.quality.drift import raw_schema_drift
from tillhouse.quality.validation import find_rule_violations
from tillhouse.sources.batches import read_batches
from tillhouse.sources.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS
from tillhouse.sources.raw import Landed, RawZone, build_raw_schema, read_raw
from tillhouse.sources.table import read_table

PAID = {
    "payment_id": 1,
    "order_id": 7,
    "payment_method": "paypal",
    "payment_status": "success",
    "order_amount": 5,
}


def upload(directory, name, body):
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, name).write_text(body, encoding="utf-8")


def test_upload_directories_and_uploads_table_yield_same_rows(
    spark, tmp_path, odd_shop
):
    for row in generate_edge_case_uploads():
        upload(tmp_path / row["entity"], row["object_key"], row["body"] or "")
    file_rows = collect_dicts(read_raw_batches(spark, str(tmp_path)))
    normalized_rows = [
        {**row, "object_key": Path(row["object_key"]).name} for row in file_rows
    ]
    assert_same_rows(normalized_rows, collect_dicts(read_raw_batches(spark, odd_shop)))


def test_ingestion_quarantines_rejected_files_and_is_idempotent(spark, tmp_path):
    bodies = [
        json.dumps([PAID]),
        json.dumps([PAID, PAID]),
        json.dumps([PAID, {}]),
        json.dumps([PAID])[:-1],
        "[]",
    ]
    for index, body in enumerate(bodies):
        upload(
            tmp_path / "in/payments",
            f"payments_batch_{index}_20240102_010000.json",
            body,
        )
    raw_dir = str(tmp_path / "raw")

    admit_uploads(spark, str(tmp_path / "in"), raw_dir)
    assert collect_tuples(
        RawZone(spark, raw_dir).read(PAYMENTS), "payment_id", "landed_at"
    ) == [(1, datetime(2024, 1, 2, 1))]
    assert collect_tuples(
        read_table(spark, f"{raw_dir}/quarantine"), "verdict", "body"
    ) == sorted(
        zip(["double_success", "bad_record", "unreadable", "empty"], bodies[1:])
    )
    files_before = list_data_files(raw_dir)
    admit_uploads(spark, str(tmp_path / "in"), raw_dir)
    assert list_data_files(raw_dir) == files_before


def test_landing_time_is_parsed_from_file_name(spark, tmp_path):
    upload(
        tmp_path, "payments_batch_1_20240630_235959.json", json.dumps([PAID], indent=2)
    )
    upload(
        tmp_path,
        "payments_batch_2_20240701_000000.json",
        json.dumps({**PAID, "payment_id": 2}),
    )
    upload(tmp_path, "payments_batch_3_20240701_000000.json", "upload timed out")
    for window, expected in [
        (Landed(before=date(2024, 7, 1)), 1),
        (Landed(since=date(2024, 7, 1)), 2),
    ]:
        assert collect_tuples(
            read_raw(spark, PAYMENTS, str(tmp_path), window), "payment_id"
        ) == [(expected,)]


def test_json_lines_without_uuid_are_duplicates_only_if_equal(spark, tmp_path):
    records = [
        PAID,
        dict(reversed(PAID.items())),
        {**PAID, "order_amount": 6, "created_at": "yesterday"},
    ]
    upload(tmp_path, "payments.jsonl", "\n".join(map(json.dumps, records)))
    rows = collect_tuples(
        read_raw(spark, PAYMENTS, str(tmp_path)), "created_at", "payment_uuid"
    )
    assert len(rows) == 3 and len(set(rows)) == 2
    assert all(created_at is None and uuid for created_at, uuid in rows)


def test_each_malformed_json_line_is_reported_as_a_violation(spark, tmp_path):
    upload(
        tmp_path,
        "payments.jsonl",
        "\n".join([json.dumps(PAID), "upload timed out", "gateway error"]),
    )
    violations_df = find_rule_violations(
        read_raw(spark, PAYMENTS, str(tmp_path)), PAYMENTS
    )
    assert violations_df.filter("rule_name = 'missing_payment_id'").count() == 2


def test_read_raw_loads_all_files_regardless_of_format_or_name(spark, tmp_path):
    def make_records(*ids):
        return [
            {**PAID, "payment_id": payment_id, "payment_metadata": {}}
            for payment_id in ids
        ]

    bodies = {
        "payments_batch_1_20240630_235959.json": json.dumps(make_records(1)),
        "payments_batch_2_20240630_235959.json": "\r\n".join(
            map(json.dumps, make_records(2, 3))
        ),
        "payments.json": json.dumps(make_records(4, 5), indent=2),
        "more.jsonl": "\n\n".join(map(json.dumps, make_records(6, 7))),
        "one per line 100%.jsonl": "[\n"
        + ",\n".join(map(json.dumps, make_records(8, 9)))
        + "\n]\n",
        "object": json.dumps(make_records(10)[0], indent=0),
        "arrays.txt": f"{json.dumps(make_records(11))}\n{json.dumps(make_records(12, 13))}",
        "empty.json": "",
    }
    for name, body in bodies.items():
        upload(tmp_path, name, body)
    assert collect_tuples(
        read_raw(spark, PAYMENTS, str(tmp_path)), "payment_id"
    ) == list(zip(range(1, 14)))
    write_records(tmp_path / "beside.parquet", PAYMENTS, make_records(14))
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(json.dumps(make_records(15)).encode())
    )
    assert collect_tuples(
        read_raw(spark, PAYMENTS, str(tmp_path)), "payment_id"
    ) == list(zip(range(1, 16)))


def test_integer_fields_accept_decimal_notation_and_string_fields_reject_numeric_zero(
    spark, tmp_path
):
    template = '[{{"product_id": {}, "product_name": "lamp", "category": {}, "price": 2, "inventory_level": {}}}]'
    cases = {
        ("7.0", '"0"', "12.0"): (7, "accepted"),
        ("9007199254740993.0", '"home"', "1.2e1"): (9007199254740993, "accepted"),
        ("7.5", '"home"', "1"): (None, "bad_record"),
        ('"7"', '"home"', "1.0"): (None, "bad_record"),
        ("8", "0", "1"): (8, "bad_record"),
    }
    for index, values in enumerate(cases):
        upload(tmp_path / "products", f"{index}.json", template.format(*values))
    validated_df = read_raw_batches(spark, str(tmp_path)).join(
        validate_raw_batches(spark, str(tmp_path)), "object_key"
    )
    assert [
        row[1:]
        for row in collect_tuples(validated_df, "object_key", "record_id", "verdict")
    ] == list(cases.values())

    upload(
        tmp_path / "lines",
        "a",
        '{"order_id": 1, "order_items": [{"product_id": 2.0, "quantity": 3E0}, null]}',
    )
    orders_df = read_raw(spark, ORDERS, f"{tmp_path}/lines")
    assert collect_tuples(
        orders_df, "order_id", "order_items.product_id", "order_items.quantity"
    ) == [(1, [2, None], [3, None])]


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop", "empty_shop"])
def test_schema_drift_matches_python_reference(spark, request, shop):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk_fields(path, value):
        yield path, json_types.get(type(value), "number")
        for name, child in value.items() if isinstance(value, dict) else ():
            yield from walk_fields(f"{path}.{name}", child)
        for child in value if isinstance(value, list) else ():
            yield from walk_fields(f"{path}[]", child)

    raw_dir = request.getfixturevalue(shop)
    files_by_field = defaultdict(list)
    declared_fields = {entity.name: entity.schema.names for entity in ENTITIES}
    for row in query_raw_zone(raw_dir, statement("uploaded_files")):
        for record in map(json.loads, row["records"] or ()):
            observed_fields = {
                field
                for name, value in record.items()
                for field in walk_fields(name, value)
            }
            for field in observed_fields | {
                (name, "absent")
                for name in declared_fields[row["entity"]]
                if name not in record
            }:
                files_by_field[(row["entity"], *field)].append(row["object_key"])
    result = collect_tuples(
        raw_schema_drift(spark, raw_dir),
        "entity",
        "field_path",
        "json_type",
        "record_count",
        "file_count",
    )
    assert result == sorted(
        (*field, len(keys), len(set(keys))) for field, keys in files_by_field.items()
    )


def test_schema_drift_classifies_nested_fields(spark, tmp_path):
    body = '{"order_id": 1, "order_id": "x", "order_items": [{"quantity": null}, 4], "Extra": [[{"a": [true]}]]}'
    upload(tmp_path / "orders", "orders_batch_1_20240102_010000.json", body)
    drift_df = raw_schema_drift(spark, str(tmp_path))
    assert collect_tuples(
        drift_df.filter("verdict <> 'absent'"), "field_path", "json_type", "verdict"
    ) == [
        ("Extra", "array", "undeclared"),
        ("Extra[]", "array", "undeclared"),
        ("Extra[][]", "object", "undeclared"),
        ("Extra[][].a", "array", "undeclared"),
        ("Extra[][].a[]", "boolean", "undeclared"),
        ("order_id", "string", "mistyped"),
        ("order_items", "array", "ok"),
        ("order_items[]", "number", "mistyped"),
        ("order_items[]", "object", "ok"),
        ("order_items[].quantity", "null", "ok"),
    ]
    assert set(collect_tuples(drift_df, "first_seen", "last_seen")) == {
        (date(2024, 1, 2),) * 2
    }


def test_export_limits_records_per_file(spark, tmp_path, odd_shop):
    export_records(
        RawZone(spark, odd_shop).read(CUSTOMERS),
        CUSTOMERS,
        str(tmp_path),
        records_per_file=200,
    )
    for file_format in ("json", "csv", "parquet"):
        df = read_batches(
            spark, f"{tmp_path}/{file_format}", file_format, build_raw_schema(CUSTOMERS)
        )
        assert collect_tuples(df.groupBy("_metadata.file_name").count(), "count") == [
            (140,),
            (200,),
            (200,),
        ]
    assert all(
        path.read_bytes().startswith(b"customer_id,")
        for path in tmp_path.glob("csv/*.csv")
    )


def test_export_round_trips_nested_records(spark, tmp_path, small_shop):
    orders_df = RawZone(spark, small_shop).read(ORDERS)
    export_records(orders_df, ORDERS, str(tmp_path))
    assert_same_rows(
        collect_dicts(read_raw(spark, ORDERS, f"{tmp_path}/json")),
        collect_dicts(orders_df),
    )


def test_export_rejects_unknown_formats_before_writing(spark, tmp_path, small_shop):
    with pytest.raises(ValueError, match="xml"):
        export_records(
            RawZone(spark, small_shop).read(ORDERS),
            ORDERS,
            str(tmp_path),
            formats=["json", "xml"],
        )
    assert not list(tmp_path.iterdir())
