"""Warehouse tables: plain partitioned Parquet directories, loaded with the write-audit-publish pattern.

Each load is written to its own hidden staging directory and then moved into the table. If the job fails while
staging, the table is unchanged. If it fails while publishing, reads raise an error until the job is rerun and
completes the publish. A table supports only one writer at a time.

Stored data is never deleted. Replaced files are archived in ``_replaced``, which readers ignore.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.session import configure_session, scratch_table
from tillhouse.sources.files import FILE_PATH_COLUMN, FileLayout, filter_by_files
from tillhouse.sources.places import with_row_locator
from tillhouse.sources.storage import HadoopPath, move_all, iter_chunks

logger = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema"
_LOADS_DIR = "_loads"
_REPLACED_DIR = "_replaced"
_READY_MARKER = "ready"
_PUBLISHED_MARKER = "published"
_DELTA_LOG_DIR = "_delta_log"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staged files are partitioned by label: either one from the table's file layout or one of these two reserved values.
_LABEL = "file_label"
_UNLABELLED = "unlabelled"
_WITHHELD = "withheld"

# Used unless the session sets a codec. Spark's default codec does not shrink UUIDs and hashes.
_COMPRESSION_CODEC = "zstd"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table using its stored schema, which preserves columns and types even when the table is empty.

    Delta tables are read through the Delta connector because their directories also contain superseded rows.
    """
    configure_session(spark)
    root = HadoopPath(spark, path)
    if (root / _DELTA_LOG_DIR).exists():
        return spark.read.load(path, format="delta")
    if _find_unpublished_loads(root):
        raise RuntimeError(
            f"A load of {path} is only partly in place. Wait for its job, or run that again."
        )
    schema, _, _ = _read_table_layout(root)
    return spark.read.load(path, format="parquet", schema=schema)


class Table:
    """A table opened for writing. If ``filing`` is omitted, the file layout of the first load is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        filing: FileLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._root = HadoopPath(spark, path)
        if (self._root / _DELTA_LOG_DIR).exists():
            raise ValueError(
                f"{path} is a Delta table, which can be read here but not loaded."
            )
        self._finish_interrupted_loads()
        self.filing = filing or _read_table_layout(self._root)[2]

    def exists(self) -> bool:
        """Return whether any load has been published, including an empty one."""
        return (self._root / _SCHEMA_FILE).exists() or bool(self._root.names())

    def read(self) -> DataFrame:
        """Read all published rows."""
        return read_table(self.spark, self.path)

    def greatest(self, *columns: str) -> dict:
        """Return the maximum of each column in a single pass, or None for a column with no values.

        Timestamps and dates are returned as strings, so they use the session time zone rather than the driver's.
        """
        if not self.exists():
            return dict.fromkeys(columns)
        df = self.read()
        temporal_columns = {
            name
            for name, data_type in df.dtypes
            if data_type.startswith(("timestamp", "date"))
        }
        max_exprs = [
            F.max(name).cast("string") if name in temporal_columns else F.max(name)
            for name in columns
        ]
        return dict(zip(columns, df.agg(*max_exprs).first()))

    def partition_name(self) -> Column:
        """Return an expression for each row's partition path, such as ``order_year=2024/order_month=7``."""
        values = {
            name: coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            for name in self.partition_by
        }
        return concat_ws(
            "/", *[concat(lit(f"{name}="), value) for name, value in values.items()]
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read the rows that may share a file layout key with ``df``, pruning all other key ranges."""
        return self.read().filter(self.filing.near(df))

    def files_holding(
        self, keys: DataFrame, within: Column | None = None, with_places: bool = False
    ) -> tuple[Iterator[str], DataFrame]:
        """Return the names of the files that contain any of the distinct ``keys``, and all rows in those files.

        Only rows that satisfy ``within`` are matched. File names are stored in a scratch table and fetched lazily.
        """
        candidates_df = (
            self.near(keys) if within is None else self.near(keys).filter(within)
        )
        matched_df = null_safe_semi_join(
            candidates_df.select(*keys.columns, col(FILE_PATH_COLUMN).alias("_file")),
            keys,
            keys.columns,
        )
        files_df = scratch_table(matched_df.select("_file").distinct().toDF("path"))
        names_df = files_df.select(
            substring_index("path", "/", -1 - len(self.partition_by))
        )
        table_df = with_row_locator(self.read()) if with_places else self.read()
        return (unquote(name) for (name,) in _iter_rows(names_df)), filter_by_files(
            table_df, files_df
        )

    def append(
        self, df: DataFrame, replacing: Iterable[str] = (), gather: bool = True
    ) -> None:
        """Append rows and remove the files or partitions in ``replacing`` in one load, creating the table if needed.

        With ``gather=False`` the shuffle is skipped, so each task writes a file for every partition it has rows for.
        """
        with self.loading(df, replacing, gather=gather):
            logger.debug("Adding rows to %s", self.path)

    def remove_partition(self, *values: int) -> None:
        """Remove the partition with the given values, if it exists."""
        partition_path = "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )
        self.append(self.read().limit(0), replacing=[partition_path])

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Raise if the directory has files but is not a warehouse table."""
        if self.exists() and not (self._root / _SCHEMA_FILE).exists():
            raise ValueError(f"{self.path} holds files that no load has written.")
        self.append(df, replacing=self._root.names())

    @contextmanager
    def loading(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        withhold: Column | None = None,
        gather: bool = True,
    ) -> Iterator[DataFrame]:
        """Like :meth:`append`, but yield the staged rows for auditing. Raising in the ``with`` block aborts the load.

        Rows that match ``withhold`` are yielded but never published. ``df`` may be derived from this table. A load
        that neither adds nor replaces anything is a no-op on an existing table.
        """
        self._require_same_layout(df)
        with (self._root / _LOADS_DIR).work_folder(
            keep_on_failure=_READY_MARKER
        ) as load_dir:
            self._write(df, f"{load_dir}/rows", withhold, gather)
            yield self.spark.read.schema(df.schema).parquet(f"{load_dir}/rows").drop(
                _LABEL
            )
            names_to_replace = (
                name
                for name in replacing
                if name.endswith(".parquet") or (self._root / name).exists()
            )
            for chunk_index, names in enumerate(iter_chunks(names_to_replace)):
                (load_dir / f"replaced/{chunk_index}").write_draft(json.dumps(names))
            if (
                _read_file_labels(load_dir)
                or (load_dir / "replaced").exists()
                or not self.exists()
            ):
                layout = {
                    "schema": df.schema.jsonValue(),
                    "partition_by": self.partition_by,
                }
                (load_dir / _READY_MARKER).write_text(
                    json.dumps(layout | {"filing": asdict(self.filing)})
                )
                self._publish(load_dir)

    def _write(
        self, df: DataFrame, output_dir: str, withhold: Column | None, gather: bool
    ) -> None:
        partition_exprs = {
            _LABEL: coalesce(nullif(self.filing.label(df), lit("")), lit(_UNLABELLED))
        }
        if withhold is not None:
            partition_exprs[_LABEL] = when(withhold, _WITHHELD).otherwise(
                partition_exprs[_LABEL]
            )
            partition_exprs |= {
                name: when(withhold, None).otherwise(col(name))
                for name in self.partition_by
            }
        partition_columns = (_LABEL, *self.partition_by)
        output_df = df.withColumns(partition_exprs)
        if gather:
            # Rebalance for well-sized output files: skewed partitions are split and small ones are coalesced.
            output_df = output_df.hint(
                "rebalance",
                *(
                    partition_columns
                    if self.filing != FileLayout()
                    else self.partition_by
                ),
            )
        if self.filing.is_ranged(df):
            output_df = output_df.sortWithinPartitions(
                *partition_columns, self.filing.key
            )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", _COMPRESSION_CODEC
        )
        output_df.write.partitionBy(*partition_columns).parquet(
            output_dir, compression=codec
        )

    def _require_same_layout(self, df: DataFrame) -> None:
        schema, partition_by, _ = _read_table_layout(self._root)
        if schema is None:
            return
        if partition_by != self.partition_by:
            raise ValueError(
                f"The table at {self.path} is partitioned by {partition_by}, not {self.partition_by}."
            )
        schema_diff = {
            (field.name, field.dataType.simpleString()) for field in schema
        } ^ set(df.dtypes)
        if schema_diff:
            raise ValueError(
                f"The rows differ from the table at {self.path} in {sorted(schema_diff)}."
            )

    def _publish(self, load_dir: HadoopPath) -> None:
        """Move a fully staged load into the table. Every step is idempotent."""
        if not (self._root / _SCHEMA_FILE).exists():
            (self._root / _SCHEMA_FILE).write_text(
                (load_dir / _READY_MARKER).read_text()
            )
        manifest_dir = load_dir / "replaced"
        data_dir = load_dir / "rows"
        replaced_names = (
            name
            for manifest in manifest_dir.names()
            for name in json.loads((manifest_dir / manifest).read_text())
        )
        move_all(
            (self._root / name, self._root / f"{_REPLACED_DIR}/{load_dir.name}/{name}")
            for name in replaced_names
        )
        move_all(
            move
            for label in _read_file_labels(load_dir)
            for move in (data_dir / f"{_LABEL}={label}").moves_into(
                self._root, label.removeprefix(_UNLABELLED)
            )
        )

    def _finish_interrupted_loads(self) -> None:
        for load_dir in _find_unpublished_loads(self._root):
            logger.warning("Finishing an interrupted load of %s", self.path)
            self._publish(load_dir)
            (load_dir / _PUBLISHED_MARKER).write_text("")


def _read_file_labels(load_dir: HadoopPath) -> set[str]:
    """Return the labels of a load's staged files, excluding the withheld label."""
    return {name.partition("=")[2] for name in (load_dir / "rows").names()} - {
        _WITHHELD
    }


def _iter_rows(df: DataFrame) -> Iterator[tuple]:
    """Yield rows lazily, fetching one partition at a time."""
    yield from df.toLocalIterator()


def _find_unpublished_loads(root: HadoopPath) -> list[HadoopPath]:
    load_dirs = [root / _LOADS_DIR / name for name in (root / _LOADS_DIR).names()]
    return [
        load_dir
        for load_dir in load_dirs
        if (load_dir / _READY_MARKER).exists()
        and not (load_dir / _PUBLISHED_MARKER).exists()
    ]


def _read_table_layout(
    root: HadoopPath,
) -> tuple[StructType | None, tuple[str, ...], FileLayout]:
    if not (root / _SCHEMA_FILE).exists():
        return None, (), FileLayout()
    layout = json.loads((root / _SCHEMA_FILE).read_text())
    return (
        StructType.fromJson(layout["schema"]),
        tuple(layout["partition_by"]),
        FileLayout(**layout.get("filing", {})),
    )
