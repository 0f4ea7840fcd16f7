"""Parse XML documents stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_xml,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from quayside.functions.arrays import evaluate_once
from quayside.functions.text import escape_regex

_CORRUPT_RECORD_COLUMN = "_malformed"

# Allowed outside the root element: whitespace, comments, processing instructions and a DOCTYPE.
_OUTSIDE_ROOT_PATTERN = r"(?:\s|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>)*+"
_ROOT_START_PATTERN = rf"(?s)\A{_OUTSIDE_ROOT_PATTERN}<([^\s/>]++)"


def parse_xml(text: Column, schema: str) -> Column:
    """Parse the root element's children into a struct, or return null if the XML is malformed.

    The root may have any name. Attributes are ignored and surrounding whitespace is trimmed. Unlike
    plain ``from_xml``, element names are case-sensitive and text after the root is an error.
    """
    root_schema = StructType.fromDDL(schema)
    document = _rename_case_mismatched_tags(
        _rename_root_tag(text), _collect_element_names(root_schema)
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "excludeAttribute": "true",
    }
    parsed = from_xml(
        document, root_schema.add(_CORRUPT_RECORD_COLUMN, StringType()), options
    )
    return evaluate_once(
        parsed,
        lambda root: when(
            root[_CORRUPT_RECORD_COLUMN].isNull(),
            root.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )


def _rename_root_tag(text: Column) -> Column:
    """Rename the first and last tags, so the document parses only if they enclose all content."""
    expanded = regexp_replace(text, rf"{_ROOT_START_PATTERN}([^<>]*)/>", "<$1$2></$1>")
    root_body = regexp_extract(
        expanded, rf"{_ROOT_START_PATTERN}(.*)</\1\s*>{_OUTSIDE_ROOT_PATTERN}\z", 2
    )
    return concat(lit("<document.root"), root_body, lit("</document.root>"))


def _rename_case_mismatched_tags(text: Column, names: set[str]) -> Column:
    names_regex = "|".join(escape_regex(name) for name in sorted(names))
    case_mismatch_regex = rf"(</?)(?!(?:{names_regex})[\s/>])((?i:{names_regex})[\s/>])"
    return regexp_replace(text, case_mismatch_regex, "$1other.$2")


def _collect_element_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _collect_element_names(data_type.elementType)
    if isinstance(data_type, StructType):
        return set(data_type.names).union(
            *(_collect_element_names(field.dataType) for field in data_type)
        )
    return set()
