"""Read and parse uploaded batch files, each containing one JSON array of records.

Files are represented as rows of ``object_key, entity, landed_at, body``, whether they come from an uploads table or
from directories. Each file is validated as a whole, so a truncated upload is never partially loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    current_timestamp,
    explode_outer,
    floor,
    forall,
    from_json,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    try_to_timestamp,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from tillhouse.functions.binding import let
from tillhouse.operators.records import union_all
from tillhouse.session import configure_session
from tillhouse.sources.entities import ENTITIES, NUMBER, WHOLE, Entity
from tillhouse.sources.files import FILE_PATH_COLUMN
from tillhouse.sources.storage import HadoopPath

UPLOAD_TABLE = "raw_batch_files.parquet"
UPLOAD_SCHEMA = "object_key string, entity string, landed_at timestamp_ntz, body string"

_EXACT_DECIMAL_TYPE = DecimalType(38, 18)
_UPLOAD_GLOB = "*.json"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the timestamp suffix of a file name such as orders_batch_0007_20240102_010000.json.
FILENAME_TIMESTAMP_PATTERN = r"_(\d{8}_\d{6})\.json$"
_FILENAME_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"


def build_upload_columns(
    entity: Entity, object_key: Column, landed_at: Column, content: Column
) -> list[Column]:
    """Build the columns that represent a file in ``UPLOAD_SCHEMA``."""
    return [
        object_key.alias("object_key"),
        lit(entity.name).alias("entity"),
        landed_at.alias("landed_at"),
        content.cast("string").alias("body"),
    ]


def get_file_landing_time() -> Column:
    """Return a scanned file's landing time: the timestamp in its name, falling back to its modification time.

    Filters on this column are pushed down to the file listing, so files outside the time range are never opened.
    """
    return _resolve_landing_time(
        col(FILE_PATH_COLUMN), col("_metadata.file_modification_time")
    )


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read all uploads under ``location``, from its uploads table if present, otherwise from per-entity directories."""
    configure_session(spark)
    root = HadoopPath(spark, location)
    if (root / UPLOAD_TABLE).exists():
        return spark.read.schema(UPLOAD_SCHEMA).parquet(f"{root}/{UPLOAD_TABLE}")
    available_entities = [
        entity for entity in ENTITIES if (root / entity.name).exists()
    ]
    if not available_entities:
        raise FileNotFoundError(
            f"{location} holds neither {UPLOAD_TABLE} nor a folder named after an entity."
        )
    entity_dirs = {entity: root / entity.name for entity in available_entities}
    non_empty_file_dfs = [
        _read_non_empty_files(spark, entity, directory)
        for entity, directory in entity_dirs.items()
    ]
    empty_file_dfs = [
        _read_empty_files(spark, entity, directory)
        for entity, directory in entity_dirs.items()
        if directory.count(_UPLOAD_GLOB)
    ]
    return union_all(non_empty_file_dfs + empty_file_dfs)


def split_uploads(files_df: DataFrame) -> DataFrame:
    """Add ``record_texts``, an array with the JSON string of each record in a file, or null if the file is malformed.

    A valid body is a single JSON array of objects or a single object. Spark's parser stops after the first value and
    ignores trailing content, so the body is wrapped in an outer array that ends with a sentinel derived from the
    body's hash. The sentinel is parsed as the second element only if the body is exactly one JSON value.
    """
    body, parsed = col("body"), col("_outline")
    is_single_object = body.rlike(r"\A\s*\{")
    array_json = when(is_single_object, concat(lit("["), body, lit("]"))).otherwise(
        body
    )
    sentinel = xxhash64(body).cast("string")
    wrapped_json = concat(
        lit("["), array_json, lit(',[{"seal":"'), sentinel, lit('"}]]')
    )
    objects = get(parsed, 0)
    is_valid = (
        (get(get(parsed, 1), 0)["seal"] == sentinel)
        & forall(objects, lambda element: element.isNotNull())
        & (~is_single_object | (array_size(objects) == 1))
    )
    # Strip the trailing ".0" from long IDs: splitting parses decimal literals as doubles, which would round them.
    normalized_json = regexp_replace(
        array_json, r'("(?<=\w")\s*:\s*-?\d{16,})\.0+(?=\s*[,}])', "$1"
    )
    return (
        files_df.withColumn(
            "_outline",
            from_json(
                wrapped_json, "array<array<struct<seal: string>>>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(
            "record_texts",
            when(
                is_valid,
                from_json(normalized_json, "array<string>", _STRICT_JSON_OPTIONS),
            ),
        )
        .drop("_outline")
    )


def parse_record(record_json: Column, entity: Entity) -> Column:
    """Parse a record with the entity's schema. Missing and mistyped fields are null, and unknown fields are ignored.

    Spark does not parse ``7.0`` or ``7e0`` as integers. Records with such values are parsed twice more: as doubles,
    to confirm that the value is a JSON number, and as decimals, to preserve precision.
    """
    as_doubles, as_decimals = (
        from_json(
            record_json,
            _replace_integer_types(numeric_type, entity.schema),
            _STRICT_JSON_OPTIONS,
        )
        for numeric_type in (NUMBER, _EXACT_DECIMAL_TYPE)
    )
    coerced = let(
        as_doubles,
        lambda double_col: let(
            as_decimals,
            lambda decimal_col: _restore_integers(
                double_col, decimal_col, entity.schema
            ),
        ),
    )
    field_pattern = "|".join(_list_integer_fields(entity.schema))
    has_plain_integers = ~record_json.rlike(rf'"(?:{field_pattern})"\s*:\s*-?\d+[.eE]')
    return when(
        has_plain_integers, from_json(record_json, entity.schema, _STRICT_JSON_OPTIONS)
    ).otherwise(coerced)


def is_number_zero(record_json: Column, field: str) -> Column:
    """Check whether a field is the JSON number 0, which is indistinguishable from "0" once parsed as a string."""
    return from_json(record_json, f"{field} double", _STRICT_JSON_OPTIONS)[field] == 0


def upload_records(split_files: DataFrame, entity: Entity) -> DataFrame:
    """Extract an entity's typed records from :func:`split_uploads` output, with their file name and landing time."""
    return (
        split_files.filter(col("entity") == entity.name)
        .select("object_key", "landed_at", explode_outer("record_texts").alias("text"))
        .filter(col("text").isNotNull())
        .select(
            inline(array(parse_record(col("text"), entity))), "landed_at", "object_key"
        )
    )


def _replace_integer_types(numeric_type: DataType, data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _replace_integer_types(numeric_type, field.dataType)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_integer_types(numeric_type, data_type.elementType))
    return numeric_type if data_type == WHOLE else data_type


def _list_integer_fields(data_type: DataType, name: str = "") -> list[str]:
    if isinstance(data_type, StructType):
        return [
            nested_name
            for field in data_type
            for nested_name in _list_integer_fields(field.dataType, field.name)
        ]
    if isinstance(data_type, ArrayType):
        return _list_integer_fields(data_type.elementType, name)
    return [name] if data_type == WHOLE else []


def _restore_integers(
    double_col: Column, decimal_col: Column, data_type: DataType
) -> Column:
    if isinstance(data_type, StructType):
        restored = double_col
        for field in (
            field for field in data_type if _list_integer_fields(field.dataType)
        ):
            restored = restored.withField(
                field.name,
                _restore_integers(
                    double_col[field.name], decimal_col[field.name], field.dataType
                ),
            )
        return restored
    if isinstance(data_type, ArrayType):
        return transform(
            double_col,
            lambda element, index: _restore_integers(
                element, get(decimal_col, index), data_type.elementType
            ),
        )
    return when(
        double_col.isNotNull() & (decimal_col == floor(decimal_col)),
        decimal_col.try_cast(WHOLE),
    )


def _scan_binary_files(spark: SparkSession, directory: HadoopPath) -> DataFrame:
    return spark.read.load(
        str(directory), format="binaryFile", pathGlobFilter=_UPLOAD_GLOB
    )


def _read_non_empty_files(
    spark: SparkSession, entity: Entity, directory: HadoopPath
) -> DataFrame:
    return _scan_binary_files(spark, directory).select(
        *build_upload_columns(
            entity, col(FILE_PATH_COLUMN), get_file_landing_time(), col("content")
        )
    )


def _read_empty_files(
    spark: SparkSession, entity: Entity, directory: HadoopPath
) -> DataFrame:
    """Return a row for each zero-byte file. The DataFrame reader skips these, but they count as failed uploads.

    ``binaryFiles`` includes them and lists paths without opening any file. The paths are passed directly to the tasks.
    """
    paths_rdd = spark._jsc.binaryFiles(f"{directory}/{_UPLOAD_GLOB}").keys().rdd()
    # Force this listing before the non-empty file scan, so an upload that lands in between is not treated as empty.
    paths_rdd.getNumPartitions()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    all_paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )
    empty_paths_df = all_paths_df.subtract(
        _scan_binary_files(spark, directory).select("path")
    )
    file_path = col("value")
    return empty_paths_df.select(
        *build_upload_columns(
            entity,
            file_path,
            _resolve_landing_time(file_path, current_timestamp()),
            lit(""),
        )
    )


def _resolve_landing_time(file_path: Column, fallback_time: Column) -> Column:
    filename_time = try_to_timestamp(
        regexp_extract(file_path, FILENAME_TIMESTAMP_PATTERN, 1),
        lit(_FILENAME_TIMESTAMP_FORMAT),
    )
    return coalesce(filename_time, fallback_time).cast("timestamp_ntz")
