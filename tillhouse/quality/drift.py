"""Schema drift detection: compare the fields and types observed in uploads with the declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    flatten,
    inline,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    str_to_map,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.functions.binding import let
from tillhouse.sources.entities import BOOLEAN, ENTITIES, NUMBER, TEXT, WHOLE
from tillhouse.sources.uploads import read_uploads, split_uploads

_JSON_TYPES = {TEXT: "string", WHOLE: "number", NUMBER: "number", BOOLEAN: "boolean"}
_NODE_ARRAY_TYPE = "array<struct<path: string, value: variant>>"
_FIELD_ARRAY_TYPE = "array<struct<field_path: string, json_type: string>>"


def iter_declared_types(data_type: DataType, path: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of a declared field and of all its nested fields."""
    if isinstance(data_type, StructType):
        yield path, "object"
        for field in data_type:
            yield from iter_declared_types(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from iter_declared_types(data_type.elementType, f"{path}[]")
    else:
        yield path, _JSON_TYPES[data_type]


def extract_field_types(record_text: Column, expected_names: Column) -> Column:
    """Return the distinct paths and JSON types in a record at any depth, plus the expected fields that are absent.

    The record is traversed breadth-first within its own row, so only each task's partial aggregates are shuffled.
    """

    def visit_level(acc: Column, _: Column) -> Column:
        expanded_nodes = transform(acc["level"], _expand_node)
        next_state = let(
            expanded_nodes,
            lambda nodes: struct(
                flatten(nodes["children"]).alias("level"),
                array_union(acc["seen"], nodes["field"]).alias("seen"),
            ),
        )
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    def traverse_record(field_map: Column) -> Column:
        missing_names = array_except(expected_names, map_keys(field_map))
        absent_fields = transform(
            missing_names, lambda name: struct(name, lit("absent"))
        )
        initial_state = struct(
            _build_child_nodes(field_map, lit("")).alias("level"),
            absent_fields.cast(_FIELD_ARRAY_TYPE).alias("seen"),
        )
        max_depth = regexp_count(record_text, lit(r"[{\[]"))
        return aggregate(sequence(lit(1), max_depth), initial_state, visit_level)[
            "seen"
        ]

    return let(
        try_parse_json(record_text).try_cast("map<string, variant>"), traverse_record
    )


def detect_schema_drift(uploads_df: DataFrame) -> DataFrame:
    """Return counts, first and last seen dates and a drift verdict per entity, path and JSON type in readable uploads."""
    entity_name = col("entity")
    path = col("field_path")
    json_type = col("json_type")
    expected_names = coalesce(
        *[
            when(entity_name == entity.name, lit(entity.schema.names))
            for entity in ENTITIES
        ]
    )
    declarations = [
        f"{entity.name}/{field_path}={field_type}"
        for entity in ENTITIES
        for field in entity.schema
        for field_path, field_type in iter_declared_types(field.dataType, field.name)
    ]
    declared_type = str_to_map(lit(",".join(declarations)), lit(","), lit("="))[
        concat_ws("/", entity_name, path)
    ]
    verdict = (
        when(declared_type.isNull(), "undeclared")
        .when(json_type == "absent", "absent")
        .when(~json_type.isin(lit("null"), declared_type), "mistyped")
        .otherwise("ok")
    )
    file_cols = ("entity", "object_key", "landed_at")
    return (
        split_uploads(uploads_df)
        .select(*file_cols, explode_outer("record_texts").alias("text"))
        .select(*file_cols, inline(extract_field_types(col("text"), expected_names)))
        .groupBy(entity_name, path, json_type)
        .agg(
            count("*").alias("record_count"),
            count_distinct("object_key").alias("file_count"),
            F.min("landed_at").cast("date").alias("first_seen"),
            F.max("landed_at").cast("date").alias("last_seen"),
        )
        .withColumn("verdict", verdict)
    )


def raw_schema_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the fields and JSON types in each entity's uploads, marking any that are undeclared, absent or mistyped."""
    return detect_schema_drift(read_uploads(spark, raw_dir))


def _build_child_nodes(field_map: Column, prefix: Column) -> Column:
    entries = map_entries(field_map)
    return transform(
        entries, lambda entry: struct(concat(prefix, entry["key"]), entry["value"])
    ).cast(_NODE_ARRAY_TYPE)


def _expand_node(node: Column) -> Column:
    """Return a struct of the node's ``field`` (its path and JSON type) and its ``children``."""
    path, value = node["path"], node["value"]

    def build_expanded_node(spark_type: Column) -> Column:
        is_object = spark_type.startswith("OBJECT")
        is_array = spark_type.startswith("ARRAY")
        json_type = (
            when(is_object, "object")
            .when(is_array, "array")
            .when(spark_type.isin("STRING", "BOOLEAN"), lower(spark_type))
            .when(spark_type != "VOID", "number")
            .otherwise("null")
        )
        elements = transform(
            value.cast("array<variant>"),
            lambda element: struct(concat(path, lit("[]")), element),
        )
        children = (
            when(
                is_object,
                _build_child_nodes(
                    value.cast("map<string, variant>"), concat(path, lit("."))
                ),
            )
            .when(is_array, elements.cast(_NODE_ARRAY_TYPE))
            .otherwise(array())
        )
        field = struct(path.alias("field_path"), json_type.alias("json_type"))
        return struct(field.alias("field"), children.alias("children"))

    return let(schema_of_variant(value), build_expanded_node)
