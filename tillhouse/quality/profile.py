"""Column profiling: null, blank and distinct counts and value ranges, computed in a single scan per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tillhouse.operators.records import union_all
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.raw import RawZone

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
HLL_PRECISION = 14

_PRIMITIVE_TYPES = ("string", "bigint", "double", "boolean")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one profile row per string, bigint, double or boolean column. Only ``approx_distinct`` is approximate."""
    profile_exprs = [
        _build_profile_expr(name, data_type)
        for name, data_type in df.dtypes
        if data_type in _PRIMITIVE_TYPES
    ]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").select(
        inline("profiles")
    )


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile the primitive columns of the four raw tables, without deduplication or cleaning."""
    raw_zone = RawZone(spark, raw_dir)
    return union_all(
        profile_columns(raw_zone.read(entity)).select(
            lit(f"raw_{entity.name}").alias("table_name"), "*"
        )
        for entity in ENTITIES
    )


def _build_profile_expr(col_name: str, data_type: str) -> str:
    quoted_col = f"`{col_name}`"
    blank_count = max_length = min_value = max_value = "NULL"
    if data_type == "string":
        blank_count = f"count_if(trim({quoted_col}) = '')"
        max_length = f"max(length({quoted_col}))"
    elif data_type != "boolean":
        finite_value = (
            f"if(abs(double({quoted_col})) < double('inf'), {quoted_col}, NULL)"
        )
        min_value = f"min({finite_value})"
        max_value = f"max({finite_value})"
    # Hash each value first, because hll_sketch_agg does not support doubles or booleans and ignores empty strings.
    hashed_value = f"if({quoted_col} IS NULL, NULL, xxhash64({quoted_col}))"
    return f"""named_struct(
        'column_name', '{col_name}',
        'row_count', count(*),
        'null_count', count(*) - count({quoted_col}),
        'blank_count', bigint({blank_count}),
        'max_length', int({max_length}),
        'min_value', double({min_value}),
        'max_value', double({max_value}),
        'approx_distinct', hll_sketch_estimate(hll_sketch_agg({hashed_value}, {HLL_PRECISION}))
    )"""
