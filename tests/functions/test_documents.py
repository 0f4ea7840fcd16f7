"""Tests for JSON and XML parsing. The malformed documents are intentional."""

from pyspark.sql.functions import parse_json, size, to_json

from quayside.functions import json_values
from quayside.functions.xml_values import parse_xml
from tests.support import evaluate_column_function


def member(convert):
    return lambda col: convert(
        json_values.get_value(json_values.parse_document(col), "$.a")
    )


def test_parse_document_requires_exactly_one_object(spark):
    expected = {' {"a": 1} ': '{"a":1}', "{}": "{}"} | dict.fromkeys(
        [
            '{"a":1',
            '{"a":1} tail',
            '{"a":1},{"a":2}',
            '{"a":1}]',
            "[{}]",
            "7",
            "null",
            "",
            None,
        ]
    )
    parsed = evaluate_column_function(
        spark, lambda col: to_json(json_values.parse_document(col)), expected
    )
    assert parsed == expected


def test_text_unquotes_strings_and_serializes_other_values_as_compact_json(spark):
    expected = {
        r'{"a": "café\n"}': "café\n",
        '{"a": ""}': "",
        '{"a": [1, "b", null]}': '[1,"b",null]',
        '{"a": true}': "true",
        '{"a": null}': None,
        '{"A": 1}': None,
    }
    assert (
        evaluate_column_function(spark, member(json_values.text), expected) == expected
    )


def test_input_cannot_spoof_end_of_document_sentinel(spark):
    spoofed_inputs = [
        '{"text":"bad"},"end of document"] junk',
        '[{}],["end of document"]] junk',
    ]
    for parse in (json_values.parse_document, json_values.parse_objects):
        assert all(
            evaluate_column_function(
                spark, lambda col: parse(col).isNull(), spoofed_inputs
            ).values()
        )


def test_parse_objects_requires_single_object_or_array(spark):
    malformed = [
        "[{},]",
        '{"a":1,}',
        "{}\n{}",
        "{},{}",
        "[{}],[{}]",
        "[{}",
        "\n",
        "7",
        "[NaN]",
        "{'a':1}",
    ]
    expected = {
        '\n {"a":\n1}\n': 1,
        "[{}, 7, null, [{}], {}]": 2,
        "[]": 0,
    } | dict.fromkeys(malformed)
    sizes = evaluate_column_function(
        spark, lambda col: size(json_values.parse_objects(col)), expected
    )
    assert sizes == expected


def test_text_returns_canonical_json(spark):
    expected = {
        '{"a": 10.0}': "10",
        '{"a": 1e3}': "1000.0",
        '{"a": 9007199254740993}': "9007199254740993",
        '{"a": {"z": 1.50, "b": 2}}': '{"b":2,"z":1.5}',
    }
    assert (
        evaluate_column_function(spark, member(json_values.text), expected) == expected
    )


def test_integers_may_be_quoted_or_unquoted(spark):
    expected = {'{"a": 7}': 7, '{"a": "-7"}': -7} | dict.fromkeys(
        [
            '{"a": 7.0}',
            '{"a": [7]}',
            '{"a": " 7"}',
            '{"a": true}',
            '{"a": 99999999999999999999}',
        ]
    )
    assert (
        evaluate_column_function(spark, member(json_values.whole_number), expected)
        == expected
    )


def test_null_fields_are_dropped_recursively_but_not_inside_strings(spark):
    expected = {
        '{"a":null,"b":{"c":1,"d":null},"e":[null,{"f":null}]}': '{"b":{"c":1},"e":[null,{}]}',
        r'{"a":"\"x\":null,}"}': r'{"a":"\"x\":null,}"}',
    }

    def drop_nulls(col):
        return to_json(json_values.drop_null_fields(parse_json(col)))

    assert evaluate_column_function(spark, drop_nulls, expected) == expected


def test_xml_children_are_case_sensitive_trimmed_and_decoded(spark):
    expected = {
        '<p:r xmlns:p="urn:x"><Item> a &amp; b </Item><Item id="1">c</Item></p:r>': [
            "a & b",
            "c",
        ],
        '<?xml version="1.0"?><r><item>a</item><Item><![CDATA[<b>]]></Item></r>': [
            "<b>"
        ],
        "<r><Other><Item>nested</Item></Other><Item>own</Item></r>": ["own"],
    }
    items = evaluate_column_function(
        spark, lambda col: parse_xml(col, "Item array<string>")["Item"], expected
    )
    assert items == expected


def test_only_well_formed_xml_is_parsed(spark):
    malformed = [
        "<r><a>1</a>",
        "<r><a>1</r>",
        "<r></r>tail",
        "<r></r><r></r>",
        "<r>&</r>",
        "text",
    ]
    expected = {"<r/>": True, "<r></r>": True} | dict.fromkeys(malformed, False)
    parsed = evaluate_column_function(
        spark, lambda col: parse_xml(col, "a array<string>").isNotNull(), expected
    )
    assert parsed == expected
