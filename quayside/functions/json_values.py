"""Parse and query JSON as variants. Keys are case-sensitive, and a missing path returns null."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    md5,
    parse_json,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from quayside.functions import parsing
from quayside.functions.arrays import evaluate_once

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(line: Column, allow_arrays: bool = False) -> Column:
    """Parse a string holding exactly one JSON object (or array, if allowed), or return null."""
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the hash of the input, so the input cannot spoof it.
    sentinel = md5(line)
    wrapped = try_parse_json(concat(lit("["), line, lit(',"'), sentinel, lit('"]')))

    def extract_document(items: Column) -> Column:
        document = get(items, 0)
        is_allowed_type = is_object(document)
        if allow_arrays:
            is_allowed_type = is_allowed_type | get_array_elements(document).isNotNull()
        return when((text(get(items, 1)) == sentinel) & is_allowed_type, document)

    return evaluate_once(get_array_elements(wrapped), extract_document)


def parse_objects(document: Column) -> Column:
    """Parse exactly one JSON object or array into an array of objects, or return null.

    Each element is a separate variant, so the document may exceed the variant size limit.
    """
    sentinel = md5(document)
    is_array = document.rlike(r"\A\s*+\[")
    array_json = when(is_array, document).otherwise(
        concat(lit("["), document, lit("]"))
    )
    wrapped = concat(lit("["), array_json, lit(',["'), sentinel, lit('"]]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def extract_objects(parts: Column) -> Column:
        items = get(parts, 0)
        is_fully_parsed = text(get(get(parts, 1), 0)) == sentinel
        is_single_document = is_array | ((size(items) == 1) & is_object(get(items, 0)))
        return when(is_fully_parsed & is_single_document, F.filter(items, is_object))

    return evaluate_once(
        from_json(wrapped, "array<array<variant>>", strict_options), extract_objects
    )


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<_:variant>").isNotNull()


def get_value(value: Column, path: str) -> Column:
    """Return the variant at ``path``, converting JSON null to SQL null."""
    extracted = try_variant_get(value, path, "variant")
    return when(~is_variant_null(extracted), extracted)


def text(value: Column, path: str = "$") -> Column:
    """Return a string's content, null for JSON null, and compact JSON for any other type.

    The JSON is canonical, so equal values produce equal strings: keys are sorted, decimals drop
    trailing zeros (``10.0`` becomes ``10``), and numbers with an exponent are formatted as doubles.
    """
    return try_variant_get(value, path, "string")


def texts(value: Column, path: str = "$") -> Column:
    """Return an array's elements as strings (see :func:`text`), or null if it is not an array."""
    return try_variant_get(value, path, "array<string>")


def get_array_elements(value: Column, path: str = "$") -> Column:
    """Return an array's elements as variants, or null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def whole_number(value: Column) -> Column:
    """Parse an integer from a JSON number or string; ``7.0`` and ``[7]`` return null."""
    is_int_or_string = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_int_or_string, parsing.whole_number(text(value)))


def documents(value: Column) -> Column:
    """Return the objects in a top-level array, or wrap a single object in an array."""
    return F.filter(coalesce(get_array_elements(value), array(value)), is_object)


def kind(value: Column) -> Column:
    """Return the JSON type name: null, string, boolean, object, array or number."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type == "VOID", "null")
        .when(
            spark_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(spark_type)
        )
        .when(value.isNotNull(), "number")
    )


def drop_null_fields(value: Column) -> Column:
    """Drop null-valued object fields at any depth. Null array elements are preserved."""
    # Both patterns consume entire string literals, so their content is never mistaken for syntax.
    stripped_json = regexp_replace(
        to_json(value), f"{_JSON_STRING_PATTERN}:null,?|({_JSON_STRING_PATTERN})", "$1"
    )
    return parse_json(
        regexp_replace(stripped_json, f",(?=}})|({_JSON_STRING_PATTERN})", "$1")
    )
