"""Infer the schema of JSON documents from the full dataset, without sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat_ws,
    count,
    lit,
    schema_of_variant,
    sha2,
    when,
)
from pyspark.sql.types import StructField, StructType

from quayside.functions import json_values
from quayside.tables.workspace import materialize

MAX_COLUMNS = 10_000

_PRECISION, _SCALE = (
    f"nvl(try_cast(regexp_extract(spark_type, '^DECIMAL.([0-9]+),([0-9]+)', {group}) AS int), 0)"
    for group in (1, 2)
)
# Statistics used to choose a column type, as (aggregate function, per-value expression) pairs.
_TYPE_AGGREGATES = {
    "has_members": ("bool_or", "spark_type LIKE 'OBJECT<_%>'"),
    "all_bigint": ("bool_and", "spark_type IN ('BIGINT', 'VOID')"),
    "all_double": ("bool_and", "spark_type IN ('DOUBLE', 'VOID')"),
    "any_double": ("bool_or", "spark_type = 'DOUBLE'"),
    "whole_digits": ("max", f"if(spark_type = 'BIGINT', 19, {_PRECISION} - {_SCALE})"),
    "scale": ("max", _SCALE),
}
# Choose a lossless column type for each path. Only numbers with an exponent are parsed as doubles.
_COLUMN_TYPE_SQL = """CASE
    WHEN inferred_type IN ('string', 'boolean') THEN inferred_type
    WHEN inferred_type = 'array' THEN 'array<variant>'
    WHEN inferred_type = 'object' AND has_members THEN NULL
    WHEN inferred_type != 'number' THEN 'variant'
    WHEN all_bigint THEN 'bigint'
    WHEN all_double THEN 'double'
    WHEN any_double OR whole_digits + scale > 38 THEN 'variant'
    ELSE format_string('decimal(38,%d)', scale)
END"""


def infer_fields(documents: DataFrame, column: str) -> DataFrame:
    """Profile every key path of the JSON objects in a variant column. Arrays are not traversed.

    Returns key_path, inferred_type (a JSON type, or ``variant`` for mixed types),
    present_count, null_count, is_nullable and column_type, which is null for an object whose
    members are reported under their own paths.

    Documents with the same schema share paths and types, so a single pass reduces them to one
    example and a count per schema. Only the examples are exploded, one nesting level at a time.
    """
    schemas = (
        documents.where(col(column).isNotNull())
        .groupBy(sha2(schema_of_variant(column), 256).alias("shape"))
        .agg(count("*").alias("documents"), any_value(column).alias("node"))
    )
    schemas = materialize(schemas, "json-shapes")
    levels = [
        _explode_members(schemas.withColumn("key_path", lit(None).cast("string")))
    ]
    while not (objects := levels[-1].where("kind = 'object'")).isEmpty():
        levels.append(_explode_members(objects))
    members = reduce(DataFrame.unionByName, levels)

    # A key containing a dot can collide with a nested key's path; count each document only once.
    per_schema = members.groupBy("key_path", "shape", "documents").agg(
        F.expr("bool_or(kind = 'null')").alias("holds_null"),
        F.expr("min(nullif(kind, 'null'))").alias("first_kind"),
        F.expr("max(nullif(kind, 'null'))").alias("last_kind"),
        *(
            F.expr(f"{agg}({expr})").alias(name)
            for name, (agg, expr) in _TYPE_AGGREGATES.items()
        ),
    )
    min_kind = F.min("first_kind")
    inferred_type = (
        when(min_kind.isNull(), "null")
        .when(min_kind == F.max("last_kind"), min_kind)
        .otherwise("variant")
    )
    total = schemas.agg(F.sum("documents")).scalar()
    return (
        per_schema.groupBy("key_path")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("documents").alias("present_count"),
            F.expr("sum(if(holds_null, documents, 0))").alias("null_count"),
            *(
                F.expr(f"{agg}({name})").alias(name)
                for name, (agg, _) in _TYPE_AGGREGATES.items()
            ),
        )
        .withColumn(
            "is_nullable", (col("null_count") > 0) | (col("present_count") < total)
        )
        .withColumn("column_type", F.expr(_COLUMN_TYPE_SQL))
        .drop(*_TYPE_AGGREGATES)
    )


def build_table_schema(fields: DataFrame) -> StructType:
    """Build a schema with one column per leaf path from the result of :func:`infer_fields`.

    More than ``MAX_COLUMNS`` columns is impractical and indicates that the documents use keys as
    data. In that case, fall back to a single variant column named ``document``.
    """
    leaves = (
        fields.where("column_type IS NOT NULL")
        .orderBy("key_path")
        .take(MAX_COLUMNS + 1)
    )
    if len(leaves) > MAX_COLUMNS:
        return StructType.fromDDL("document variant")
    types = {
        name: StructType.fromDDL(name) for name in {row.column_type for row in leaves}
    }
    return StructType(
        [StructField(row.key_path, types[row.column_type]) for row in leaves]
    )


def _explode_members(objects: DataFrame) -> DataFrame:
    members = objects.sparkSession.tvf.variant_explode(col("node").outer())
    return objects.lateralJoin(members).select(
        "shape",
        "documents",
        concat_ws(".", "key_path", "key").alias("key_path"),
        json_values.kind(col("value")).alias("kind"),
        schema_of_variant("value").alias("spark_type"),
        col("value").alias("node"),
    )
