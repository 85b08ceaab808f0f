"""Batch exports for downstream systems: JSON Lines, CSV or Parquet, with a limit on records per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORDS_PER_FILE = 50_000

_TEXT_FORMAT_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Options that let values round-trip unchanged. By default CSV would trim leading and trailing whitespace.
FORMAT_OPTIONS = {
    "json": _TEXT_FORMAT_OPTIONS,
    "csv": {
        **_TEXT_FORMAT_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}


def write_batches(
    df: DataFrame, path: str, file_format: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``df`` to ``path``, which must not already exist, with at most ``records_per_file`` records per file."""
    if records_per_file < 1:
        raise ValueError("A batch file holds at least one record.")
    df.write.save(
        path,
        format=file_format,
        maxRecordsPerFile=records_per_file,
        **get_format_options(file_format),
    )


def read_batches(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_batches`, failing fast on malformed records."""
    return spark.read.load(
        path,
        format=file_format,
        schema=schema,
        mode="FAILFAST",
        **get_format_options(file_format),
    )


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for a file format. Raise ``ValueError`` if it is unsupported."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}."
        )
    return FORMAT_OPTIONS[file_format]
