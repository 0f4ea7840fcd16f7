import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode

from quayside.functions import json_values
from quayside.sources import multiline
from quayside.sources.formats import CSV, SEMICOLON_EXPORT, JsonFormat, XmlFormat
from quayside.sources.stage import WHOLE_FILE_SEPARATOR
from tests.support import to_multiset, evaluate_column_function, values


@pytest.mark.parametrize(
    "dialect",
    [
        {"delimiter": ",", "quotechar": '"'},
        {"delimiter": "|", "quotechar": "'", "quoting": csv.QUOTE_ALL},
        {"delimiter": ",", "quotechar": '"', "escapechar": "\\", "doublequote": False},
        {
            "delimiter": "\t",
            "quotechar": None,
            "escapechar": "\\",
            "quoting": csv.QUOTE_NONE,
        },
    ],
)
def test_parses_lines_written_by_csv_module(spark, dialect):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices("a,|\t\"' \\é🙂", k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="", **dialect).writerow(fields)
        expected[buffer.getvalue()] = fields
    file_format = CSV.with_options(
        delimiter=dialect["delimiter"],
        enclosure=dialect["quotechar"],
        escape=dialect.get("escapechar"),
        null_tokens=(),
    )
    assert evaluate_column_function(spark, file_format.parse, expected) == expected


def test_only_unquoted_null_tokens_are_null(spark):
    expected = {
        ',"",NULL,"NULL", ,': [None, "", None, "NULL", " ", None],
        'a"b,"open,c': ['a"b', '"open', "c"],
    }
    assert evaluate_column_function(spark, CSV.parse, expected) == expected


def test_trims_fields_and_keeps_trailing_escape(spark):
    file_format = CSV.with_options(trim=True, escape="\\", null_tokens=("\\N",))
    expected = {' a , " b, " ,\\N,c\\': ["a", " b, ", None, "c\\"]}
    assert evaluate_column_function(spark, file_format.parse, expected) == expected


def test_semicolon_export_splits_inside_quotes(spark):
    expected = {'"a;b";"null";""': ['"a', 'b"', None, '""']}
    assert evaluate_column_function(spark, SEMICOLON_EXPORT.parse, expected) == expected


@pytest.mark.parametrize("escape", [None, "\\"])
def test_parses_million_character_field_without_truncation(spark, escape):
    line = 'a,"' + 'x,""y' * 250_000 + '",b'
    parsed = evaluate_column_function(
        spark, CSV.with_options(escape=escape).parse, [line]
    )[line]
    assert parsed == ["a", 'x,"y' * 250_000, "b"]


@pytest.mark.parametrize(
    "dialect",
    [
        {"quotechar": '"'},
        {"quotechar": '"', "escapechar": "\\", "doublequote": False},
        {"quotechar": None, "escapechar": "\\", "quoting": csv.QUOTE_NONE},
    ],
)
def test_multiline_records_are_reassembled_across_splits_and_blocks(
    stage, deliver, configure, like_a_cluster, monkeypatch, dialect
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    monkeypatch.setattr(multiline, "BLOCK_SIZE", 4)
    rng, buffer = random.Random(11), io.StringIO()
    records = [
        [
            str(record_id),
            *("".join(rng.choices('a,"\n\\', k=rng.randint(0, 8))) for _ in "ab"),
        ]
        for record_id in range(400)
    ]
    records[200][1] = "line\n" * 1_000
    csv.writer(buffer, lineterminator="\n", **dialect).writerows(records)
    deliver("notes.csv", buffer.getvalue())
    quote_options = {
        "enclosure": dialect["quotechar"],
        "escape": dialect.get("escapechar"),
    }
    file_format = CSV.with_options(multiline=True, null_tokens=(), **quote_options)
    parsed_rows = file_format.read(stage, stage.files()).collect()
    assert to_multiset(row.record for row in parsed_rows) == to_multiset(records)


def test_mid_field_quote_is_literal_and_unclosed_quote_is_malformed(stage, deliver):
    lines = [
        '1,5" nail,x',
        "2,plain,y",
        '3,7" nail,z',
        '4,"d',
        "",
        'e",w',
        '5,"open',
        "6,f",
    ]
    deliver("notes.csv", *lines)
    records_df = CSV.with_options(multiline=True).read(stage, stage.files())
    assert dict(records_df.select("line_no", "record").collect()) == {
        1: ["1", '5" nail', "x"],
        2: ["2", "plain", "y"],
        3: ["3", '7" nail', "z"],
        4: ["4", "d\n\ne", "w"],
        7: None,
        8: None,
    }


def test_trims_whitespace_before_unescaping(spark):
    file_format = CSV.with_options(
        enclosure=None, escape="\\", trim=True, null_tokens=("", r"\N")
    )
    expected = {
        "\t\\ a\\  ," + r' \N ,\\N,\N\ , ,"b\,': [" a ", None, r"\N", "N ", None, '"b,']
    }
    assert evaluate_column_function(spark, file_format.parse, expected) == expected


def test_date_and_timestamp_parsing_is_strict(spark):
    file_format = CSV.with_options(
        date_format="dd/MM/yyyy", timestamp_format="dd.MM.yyyy HH:mm"
    )
    invalid_dates = [
        "30/02/2024",
        "1/02/2024",
        "01/02/24",
        "2024-02-01",
        "01/02/2024 ",
        "",
        None,
    ]
    expected_dates = {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert (
        evaluate_column_function(spark, file_format.date, expected_dates)
        == expected_dates
    )
    expected_timestamps = {"10.03.2024 02:30": datetime(2024, 3, 10, 2, 30)}
    expected_timestamps |= dict.fromkeys(
        ["10.03.2024 24:00", "10x03x2024 02:30", "10.03.2024"]
    )
    assert (
        evaluate_column_function(spark, file_format.timestamp, expected_timestamps)
        == expected_timestamps
    )


def test_rejects_escape_equal_to_delimiter():
    with pytest.raises(ValueError, match="different single characters"):
        CSV.with_options(escape=",")


def test_reads_whole_file_json_and_xml_documents(stage, deliver):
    deliver("people.json", "[", '  {"name": "a"},', '  {"name": "b"}', "]")
    deliver(
        "people.xml", '<?xml version="1.0"?>', "<all>", "  <name>c</name>", "</all>"
    )
    json_format = JsonFormat(outer_arrays=True, line_end=WHOLE_FILE_SEPARATOR)
    people_df = json_format.read(stage, stage.files("people.json")).select(
        explode(json_values.documents(col("record"))).alias("person")
    )
    assert values(people_df.selectExpr("person:name::string AS name"), "name") == [
        "a",
        "b",
    ]
    xml_format = XmlFormat(schema="name string", line_end=WHOLE_FILE_SEPARATOR)
    assert xml_format.read(stage, stage.files("people.xml")).first().record.name == "c"
