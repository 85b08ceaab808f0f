"""Test helpers for building small raw zones and comparing results."""

import itertools
import math
import re
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.sources.raw import build_raw_schema

UPLOAD_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("entity", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("body", pa.string()),
    ]
)

_record_counter = itertools.count()


def record(entity, record_id, created_at, **fields):
    """Build a raw record that lands one day after ``created_at``. UUIDs increase with each call."""
    created_ts = datetime.fromisoformat(created_at)
    key_fields = {
        entity.id: record_id,
        entity.uuid: f"uuid-{next(_record_counter):06d}",
    }
    return {
        **key_fields,
        "created_at": str(created_ts),
        "landed_at": created_ts + timedelta(days=1),
        **fields,
    }


def make_customer(customer_id, created_at, **fields):
    return record(CUSTOMERS, customer_id, created_at, **fields)


def make_product(product_id, created_at, **fields):
    return record(PRODUCTS, product_id, created_at, **fields)


def order(order_id, created_at, **fields):
    return record(
        ORDERS, order_id, created_at, **{"order_date": created_at[:10], **fields}
    )


def payment(payment_id, created_at, **fields):
    return record(
        PAYMENTS, payment_id, created_at, **{"payment_date": created_at[:10], **fields}
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_raw_df(spark, entity, records):
    """Create a DataFrame from records using the entity's raw schema."""
    return spark.createDataFrame(
        _to_arrow_table(entity, records), build_raw_schema(entity)
    )


def _to_arrow_table(entity, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(build_raw_schema(entity))
    )


def write_records(path, entity, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(entity, records), path)


def write_raw_zone(raw_dir, uploads=(), **records):
    """Write the raw tables and return the directory path. Omitted entities are written as empty tables."""
    for entity in ENTITIES:
        write_records(
            raw_dir / f"raw_{entity.name}.parquet", entity, records.get(entity.name, ())
        )
    pq.write_table(
        pa.Table.from_pylist(list(uploads), UPLOAD_SCHEMA),
        raw_dir / "raw_batch_files.parquet",
    )
    return str(raw_dir)


def list_data_files(table_dir):
    """Return the relative paths of a table's Parquet files, excluding hidden paths that readers ignore."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {
        str(path)
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


@contextmanager
def unreadable(*files):
    """Temporarily corrupt the files so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def query_raw_zone(raw_dir, sql):
    """Run a DuckDB query against the raw zone tables and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_path in Path(raw_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_dicts(df):
    """Collect a DataFrame as dictionaries, with naive UTC timestamps regardless of the local time zone."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sort_nulls_first(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_nulls_first(rows):
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df):
    """Return the initial physical plan, or the final executed plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(df, column):
    """Count the shuffles in the DataFrame's plan whose input includes the column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE
    )
    return sum(column in re.findall(r"(\w+)#", columns) for columns in exchange_inputs)


def assert_same_rows(actual, expected):
    """Assert that column names, types and values match, ignoring row order. Floats are compared with a tolerance."""

    def sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return repr(left) == repr(right)

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(expected)
