"""Raw zone readers. Records are returned as uploaded, with dates as strings and monetary amounts as doubles."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillhouse.functions.convert import flag, parse_time
from tillhouse.session import configure_session, scratch_table
from tillhouse.sources.entities import Entity
from tillhouse.sources.files import FILE_PATH_COLUMN, filter_by_files
from tillhouse.sources.places import with_row_locator
from tillhouse.sources.storage import HadoopPath
from tillhouse.sources.uploads import (
    FILENAME_TIMESTAMP_PATTERN,
    get_file_landing_time,
    parse_record,
    split_uploads,
    build_upload_columns,
    upload_records,
)

_CORRUPT_RECORD_COLUMN = "_damaged_line"
_VISIBLE_FILES_GLOB = "[^_.]*"
_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class Landed:
    """The landing time range a run reads, from ``since`` (inclusive) to ``before`` (exclusive). Both are optional."""

    since: date | None = None
    before: date | None = None

    def includes(self, landed_at: Column) -> Column:
        """Return a predicate that is true when ``landed_at`` falls within this window."""
        in_window = lit(True)
        if self.since:
            in_window &= landed_at >= lit(self.since.isoformat()).cast("timestamp_ntz")
        if self.before:
            in_window &= landed_at < lit(self.before.isoformat()).cast("timestamp_ntz")
        return in_window

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``landed_at`` falls within this window."""
        return (
            df.filter(self.includes(col("landed_at")))
            if self.since or self.before
            else df
        )


UNBOUNDED_WINDOW = Landed()


def build_raw_schema(entity: Entity) -> StructType:
    """Return the entity's declared schema with the ``landed_at`` timestamp appended."""
    return StructType(
        [*entity.schema.fields, StructField("landed_at", TimestampNTZType())]
    )


def read_raw(
    spark: SparkSession,
    entity: Entity,
    source: str,
    landing_window: Landed = UNBOUNDED_WINDOW,
) -> DataFrame:
    """Read raw rows with the declared schema from a Parquet table, JSON files, or a directory containing both.

    A JSON file may have any name and contain an array, an object or JSON Lines. A malformed array or object yields no
    rows here; the intake jobs are responsible for quarantining it. JSON Lines files have no intake step, so a corrupt
    line yields a record of nulls, which validation then reports.
    """
    raw_df, _ = _read_mixed_formats(spark, entity, source, landing_window)
    return raw_df


def read_raw_with_locator(
    spark: SparkSession,
    entity: Entity,
    source: str,
    landing_window: Landed = UNBOUNDED_WINDOW,
) -> DataFrame:
    """Read like :func:`read_raw` and add row locators. JSON is parsed once and materialized to a scratch table."""
    raw_df, is_parquet_only = _read_mixed_formats(spark, entity, source, landing_window)
    return with_row_locator(raw_df if is_parquet_only else scratch_table(raw_df))


def _read_mixed_formats(
    spark: SparkSession, entity: Entity, source: str, landing_window: Landed
) -> tuple[DataFrame, bool]:
    """Return the raw rows and whether they all come from Parquet files."""
    configure_session(spark)
    source_path = HadoopPath(spark, source)
    reader = spark.read.schema(build_raw_schema(entity))
    parquet_file_count = source_path.count("*.parquet")
    if source_path.is_file() or not parquet_file_count:
        sample_path = (
            source_path
            if source_path.is_file()
            else source_path.first(_VISIBLE_FILES_GLOB)
        )
        while sample_path and not sample_path.is_file():
            sample_path = sample_path.first(_VISIBLE_FILES_GLOB)
        if (
            sample_path
            and sample_path.first_bytes(len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
        ):
            return _read_json(spark, entity, source, landing_window), False
    elif source_path.count(_VISIBLE_FILES_GLOB) > parquet_file_count:
        parquet_df = landing_window.select(
            reader.parquet(source, pathGlobFilter="*.parquet")
        )
        return (
            _read_json(spark, entity, source, landing_window).unionByName(parquet_df),
            False,
        )
    return landing_window.select(reader.parquet(source)), True


def _read_json(
    spark: SparkSession, entity: Entity, source: str, landing_window: Landed
) -> DataFrame:
    """Read each JSON file according to its detected layout. JSON Lines files stay splittable, so can be any size."""
    file_name = col("_metadata.file_name")
    is_json = ~file_name.endswith(".parquet")
    in_window = landing_window.includes(get_file_landing_time())
    # A line may carry its own landing time, so only files with a timestamp in their name can be pruned.
    lines_df = spark.read.text(source).filter(
        is_json & (in_window | ~file_name.rlike(FILENAME_TIMESTAMP_PATTERN))
    )
    lines_df = lines_df.filter(col("value").rlike(r"\S"))
    layouts_df = scratch_table(_detect_json_layouts(lines_df))

    wholetext_df = spark.read.text(source, wholetext=True).filter(is_json & in_window)
    uploads_df = wholetext_df.select(
        *build_upload_columns(
            entity, col(FILE_PATH_COLUMN), get_file_landing_time(), col("value")
        )
    )
    document_records_df = upload_records(
        split_uploads(filter_by_files(uploads_df, layouts_df.filter("NOT is_lines"))),
        entity,
    ).drop("object_key")

    line = col("value")
    line_landed_at = when(
        line.contains('"landed_at"'),
        from_json(line, "landed_at timestamp_ntz")["landed_at"],
    )
    timestamped_df = lines_df.select(
        line.alias("body"),
        coalesce(line_landed_at, get_file_landing_time()).alias("landed_at"),
    )
    corrupt_record = when(col("record_texts").isNull(), col("body")).alias(
        _CORRUPT_RECORD_COLUMN
    )
    line_records_df = (
        split_uploads(
            landing_window.select(
                filter_by_files(timestamped_df, layouts_df.filter("is_lines"))
            )
        )
        .select(
            "landed_at",
            corrupt_record,
            explode(coalesce("record_texts", array(lit("{}")))).alias("text"),
        )
        .select(
            inline(array(parse_record(col("text"), entity))),
            "landed_at",
            _CORRUPT_RECORD_COLUMN,
        )
    )
    return with_record_identity(
        line_records_df.unionByName(document_records_df, allowMissingColumns=True),
        entity,
    ).drop(_CORRUPT_RECORD_COLUMN)


def _detect_json_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``path`` and an ``is_lines`` flag indicating JSON Lines.

    A file is JSON Lines if it has multiple lines and the first, or at least half, look like complete objects or arrays.
    """
    line = btrim("value", lit(" \t"))
    is_complete = (line.startswith("{") & line.endswith("}")) | (
        line.startswith("[") & line.endswith("]")
    )
    line_position = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    line_flags_df = lines_df.select(
        col(FILE_PATH_COLUMN).alias("path"),
        is_complete.alias("is_whole"),
        line_position.alias("place"),
    )
    looks_like_jsonl = flag(min_by("is_whole", "place")) | (
        2 * count_if("is_whole") >= count("*")
    )
    return line_flags_df.groupBy("path").agg(
        ((count("*") > 1) & looks_like_jsonl).alias("is_lines")
    )


def with_record_identity(records_df: DataFrame, entity: Entity) -> DataFrame:
    """Fill in missing UUIDs and null out malformed ``created_at`` values, as every job expects of raw rows.

    Deduplication uses the UUID, so a record without one gets a content hash. Versions are ordered by the
    ``created_at`` string, so a malformed value becomes null, which sorts before any timestamp.
    """
    content_cols = [
        name
        for name in records_df.columns
        if name in (*entity.schema.names, _CORRUPT_RECORD_COLUMN)
    ]
    content_hash = sha2(to_json(struct(*content_cols)), 256)
    return records_df.withColumns(
        {
            entity.uuid: coalesce(entity.uuid, content_hash),
            "created_at": when(parse_time("created_at").isNotNull(), col("created_at")),
        }
    )


def build_time_range_filter(raw_df: DataFrame) -> Column:
    """Return a predicate matching stored records whose ``created_at`` is null or within the range of ``raw_df``.

    This lets the lookup for already loaded records skip a table's older files.
    """
    min_created_at, max_created_at = raw_df.agg(
        F.min("created_at"), F.max("created_at")
    ).first()
    return (
        col("created_at").between(min_created_at, max_created_at)
        | col("created_at").isNull()
    )


@dataclass(frozen=True)
class RawZone:
    """A directory containing a ``raw_<entity>.parquet`` table or an ``<entity>`` subdirectory for each entity."""

    spark: SparkSession
    location: str
    landed: Landed = UNBOUNDED_WINDOW

    def path(self, entity: Entity) -> str:
        """Return the path to an entity's raw data."""
        root = HadoopPath(self.spark, self.location)
        table_path = root / f"raw_{entity.name}.parquet"
        return str(table_path) if table_path.exists() else f"{root}/{entity.name}"

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows, including duplicates."""
        return read_raw(self.spark, entity, self.path(entity), self.landed)
