import csv
import gzip
import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.frames import create_local_df
from quayside.operators.compare import CheckFailed
from quayside.sources.backup import Backup
from quayside.sources.external import FileView
from quayside.sources.unload import (
    BACKUP_CSV,
    GZIP_CSV,
    GZIP_JSON,
    ORC,
    PARQUET,
    read_export,
    estimate_rows_per_file,
    unload,
)
from tests.support import to_multiset, values

SCHEMA = "text string, amount decimal(10,4), day date, at timestamp_ntz, last string"


def make_edge_case_rows():
    rng = random.Random(2)
    tokens = [
        "",
        " ",
        "NULL",
        "\\N",
        "\\",
        "\\n",
        "\\134",
        '"',
        ",",
        "\n",
        "\r",
        "\0",
        "#",
        "🙂",
    ]
    texts = [None, *tokens, *("".join(rng.choices(tokens, k=4)) for _ in range(200))]
    typed_values = (
        Decimal("-0.0001"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
    )
    return [(text, *typed_values, text) for text in texts] + [(None,) * 5] * 2


@pytest.mark.parametrize(
    "export_format",
    [BACKUP_CSV, GZIP_CSV, replace(GZIP_CSV, header=True), GZIP_JSON, PARQUET, ORC],
)
def test_backup_and_restore_round_trips_all_values(spark, workspace, export_format):
    source_df = create_local_df(spark, make_edge_case_rows(), SCHEMA)
    target = workspace.table("restored")
    Backup.create(source_df, workspace.path("backup"), export_format).restore(
        target, source_df
    )
    assert to_multiset(target.read()) == to_multiset(make_edge_case_rows())


def test_standard_csv_reader_reads_exported_text_unchanged(spark, tmp_path):
    text_df = create_local_df(spark, make_edge_case_rows(), SCHEMA).select(
        "text", "last"
    )
    unload(text_df, str(tmp_path / "export"), single_file=True)
    with gzip.open(next(tmp_path.glob("export/*.gz")), "rt", newline="") as file:
        assert to_multiset(csv.reader(file)) == to_multiset(text_df.fillna(""))


def test_export_survives_failed_overwrite_and_can_overwrite_its_source(
    spark, workspace
):
    folder = workspace.path("export")
    unload(spark.range(3), folder)
    failing_df = spark.range(1).where("raise_error('simulated') IS NULL")
    with pytest.raises(Exception, match="simulated"):
        unload(failing_df, folder, overwrite=workspace.remove)
    exported_df = read_export(spark, folder, GZIP_CSV, "id bigint")
    unload(exported_df.where("id > 0"), folder, overwrite=workspace.remove)
    assert values(read_export(spark, folder, GZIP_CSV, "id bigint"), "id") == [1, 2]


def test_restore_rejects_backup_that_differs_from_source(spark, workspace):
    backup = Backup.create(spark.range(3), workspace.path("backup"), PARQUET)
    target = workspace.table("restored")
    source_df = spark.range(3).union(spark.range(1))
    with pytest.raises(CheckFailed):
        backup.restore(target, expected=source_df)
    with pytest.raises(CheckFailed):
        backup.require_row_count(source_df)
    assert not target.exists()


def test_existing_output_raises_unless_overwriting(spark, workspace):
    folder = workspace.path("export")
    unload(spark.range(3), folder)
    with pytest.raises(FileExistsError):
        unload(spark.range(1), folder)
    unload(spark.range(1), folder, overwrite=workspace.remove)
    assert values(read_export(spark, folder, GZIP_CSV, "id bigint"), "id") == [0]


@pytest.mark.parametrize(
    ("options", "files"), [({"single_file": True}, 1), ({"max_rows_per_file": 10}, 10)]
)
def test_file_size_options(spark, workspace, options, files):
    unload(
        spark.range(100, numPartitions=2), workspace.path("export"), PARQUET, **options
    )
    assert len(spark.read.parquet(workspace.path("export")).inputFiles()) == files


def test_estimated_rows_per_file_respects_size_limit(spark, tmp_path):
    df = spark.range(2_000).selectExpr("sha2(string(id), 256) AS text")
    unload(
        df,
        str(tmp_path / "export"),
        max_rows_per_file=estimate_rows_per_file(df, 4_000),
    )
    assert 1_000 < max(file.stat().st_size for file in tmp_path.rglob("*.gz")) <= 4_000


@pytest.mark.parametrize(
    ("keep", "line"), [(False, '{"a":""}'), (True, '{"a":"","b":null}')]
)
def test_json_null_fields_are_written_only_with_keep_nulls(
    spark, workspace, keep, line
):
    df = create_local_df(spark, [("", None)], "a string, b string")
    unload(df, workspace.path("export"), replace(GZIP_JSON, keep_nulls=keep))
    assert values(spark.read.text(workspace.path("export")), "value") == [line]


def test_file_view_picks_up_new_files(spark, workspace):
    view = FileView(spark, workspace.path("exports"), GZIP_CSV, "number bigint")
    unload(spark.range(1), workspace.path("exports/first"))
    assert values(view.read(), "number") == [0]
    unload(spark.range(1, 3), workspace.path("exports/second"))
    assert values(view.read(), "number") == [0, 1, 2]
