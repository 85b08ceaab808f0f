"""Register stored tables in the session's catalog so that they can be queried with SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, replace, str_to_map, url_decode
from pyspark.sql.types import StructType

from tillhouse.sources.storage import HadoopPath
from tillhouse.sources.table import NULL_PARTITION, read_table


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_uri(spark, location)}"
    )


def register_table(
    spark: SparkSession, table: str, path: str, partition_by: Sequence[str]
) -> None:
    """Register the directory at ``path`` as an external table, using the schema of the stored data.

    An existing external table is dropped first, which leaves its data intact. A managed table with the same name
    raises ``ValueError``, because dropping it would delete its data.
    """
    quoted_name = _quote_identifier(table)
    if (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table} exists and is not an external table.")
    schema_ddl = read_table(spark, path).schema.toDDL()
    spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
    spark.sql(
        f"CREATE TABLE {quoted_name} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))}) LOCATION {_quote_uri(spark, path)}"
    )
    sync_partitions(spark, table)


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Add and drop catalog partitions to match the table's directory. Run this after each load."""
    spark.sql(f"MSCK REPAIR TABLE {_quote_identifier(table)} SYNC PARTITIONS")


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the partitions currently registered in the catalog, without reading any data."""
    return spark.sql(f"SHOW PARTITIONS {_quote_identifier(table)}")


def list_partition_values(spark: SparkSession, table: str) -> DataFrame:
    """Parse :func:`list_partitions` into one typed column per partition column. The null partition maps to null."""
    partition_spec = str_to_map("partition", lit("/"), lit("="))

    def parse_value(name: str, data_type: str) -> Column:
        decoded = url_decode(replace(partition_spec[name], lit("+"), lit("%2B")))
        return nullif(decoded, lit(NULL_PARTITION)).cast(data_type).alias(name)

    partition_cols = [
        column
        for column in spark.catalog.listColumns(_quote_identifier(table))
        if column.isPartition
    ]
    return list_partitions(spark, table).select(
        *(parse_value(column.name, column.dataType) for column in partition_cols)
    )


def read_with_schema(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a stored table with a declared schema, tolerating schema drift.

    Columns are matched by name and cast to their declared types. Missing columns are filled with nulls,
    and undeclared columns are not read.
    """
    return read_table(spark, path).to(StructType.fromDDL(schema_ddl))


def _quote_identifier(identifier: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", identifier):
        raise ValueError(f"{identifier!r} is not a plain SQL name.")
    return ".".join(f"`{part}`" for part in identifier.split("."))


def _quote_uri(spark: SparkSession, path: str) -> str:
    escaped = (
        HadoopPath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"
