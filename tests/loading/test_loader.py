"""Tests for the file loader. Some input records are deliberately malformed."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import udf

from quayside.functions import parsing
from quayside.functions.times import utc_now
from quayside.loading import reconcile
from quayside.loading.layout import Field, Layout
from quayside.loading.loader import LoadAborted, Loader, OnError
from quayside.loading.log import load_history
from quayside.loading.mixed import split_by_field_count
from quayside.operators.compare import CheckFailed
from quayside.sources.formats import CSV
from tests.support import to_multiset, crash_on_commit, values

LAYOUT = Layout(
    [Field("name"), Field("day", parsing.calendar_date)], exact_field_count=True
)


@pytest.fixture
def loader(workspace, deliver):
    deliver("clean.csv", "a,1/2/2024", "b,2024-01-03")
    deliver("mixed.csv", "c,", "", "d,soon", '"e,f"')
    return Loader(workspace.table("people"), CSV, LAYOUT, OnError.CONTINUE)


def get_file_statuses(loader, load_result):
    return dict(
        loader.report(load_result.load_id).select("file_path", "status").collect()
    )


def test_continue_loads_valid_records_and_stores_rejects(loader, stage):
    load_result = loader.load(stage)
    assert to_multiset(loader.target.read()) == to_multiset(
        [("a", date(2024, 1, 2)), ("b", date(2024, 1, 3)), ("c", None)]
    )
    rejects_df = loader.log.rejects(load_result.load_id)
    assert to_multiset(
        rejects_df.select("line_no", "category", "column_name", "rejected_record")
    ) == to_multiset(
        [(3, "conversion", "day", "d,soon"), (4, "parsing", None, '"e,f"')]
    )
    assert get_file_statuses(loader, load_result) == {
        "clean.csv": "LOADED",
        "mixed.csv": "PARTIALLY_LOADED",
    }
    split_df = reconcile.split_rejects(rejects_df, CSV, ["name", "day"]).drop(
        "file_path"
    )
    assert to_multiset(split_df) == to_multiset(
        [(3, 2, "d", "soon"), (4, 1, "e,f", None)]
    )


def test_skipped_file_loads_after_being_fixed(loader, stage, deliver):
    loader = replace(loader, on_error=OnError.SKIP_FILE)
    assert get_file_statuses(loader, loader.load(stage))["mixed.csv"] == "LOAD_FAILED"
    assert values(loader.target.read(), "name") == ["a", "b"]
    deliver("mixed.csv", "c,")
    assert loader.load(stage).skipped == ["clean.csv"]
    assert values(loader.target.read(), "name") == ["a", "b", "c"]


def test_abort_reports_first_error_and_leaves_target_unchanged(loader, stage, deliver):
    loader = replace(loader, on_error=OnError.ABORT_STATEMENT)
    loader.create_target(stage)
    with pytest.raises(LoadAborted, match="mixed.csv, line 3, column day"):
        loader.load(stage)
    assert loader.target.read().isEmpty()
    deliver("mixed.csv", "c,")
    loader.load(stage)
    assert values(loader.target.read(), "name") == ["a", "b", "c"]


def test_files_load_once_unless_forced(loader, stage, deliver):
    loader.load(stage)
    deliver("clean.csv", "changed,")
    assert loader.load(stage).files == {}
    assert loader.target.version().number == 1
    loader.load(stage, force=True)
    assert values(loader.target.read(), "name") == ["a", "b", "c", "c", "changed"]


@pytest.mark.parametrize("match_content", [False, True])
def test_only_new_staged_files_are_collected_to_driver(
    spark, loader, stage, deliver, monkeypatch, match_content
):
    loader = replace(loader, match_content=match_content)
    loader.load(stage)
    deliver("new.csv", "n,")
    dataframe_cls = type(spark.range(0))
    collected_rows = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    assert list(loader.load(stage).files) == ["new.csv"]
    assert [row.file_path for row in collected_rows] == ["new.csv"]


def test_match_content_reloads_only_changed_files(loader, stage, deliver):
    loader = replace(loader, match_content=True)
    loader.load(stage)
    deliver("clean.csv", "changed,")
    assert loader.load(stage).skipped == ["mixed.csv"]
    assert values(loader.target.read(), "name") == ["a", "b", "c", "changed"]


@pytest.mark.parametrize("stopped_at", ["", "/load_history", "/load_rejects"])
def test_retrying_interrupted_load_creates_no_duplicates(loader, stage, stopped_at):
    with crash_on_commit(loader.target.path + stopped_at):
        loader.load(stage)
    loader.load(stage)
    assert values(loader.target.read(), "name") == ["a", "b", "c"]
    assert (loader.log.history().count(), loader.log.rejects().count()) == (2, 2)


def test_validation_and_preview_write_nothing(loader, stage):
    assert values(loader.validate(stage), "line_no") == [3, 4]
    assert values(loader.preview(stage, rows=3), "name") == ["a", "b", "c"]
    with pytest.raises(LoadAborted):
        loader.preview(stage, rows=4)
    assert not loader.target.exists() and not loader.log.exists()


def test_validation_can_include_partially_loaded_files(loader, stage):
    loader.load(stage)
    assert loader.validate(stage).isEmpty()
    assert values(loader.validate(stage, include_partially_loaded=True), "line_no") == [
        3,
        4,
    ]


def test_only_files_without_errors_are_purged(loader, stage):
    purged_paths = []
    loader.load(stage, purge=purged_paths.append)
    assert purged_paths == [f"{stage.root}/clean.csv"]


def test_load_options_override_file_format(loader, stage, deliver):
    deliver("other/piped.csv", "name|day", "z|")
    loader.load(stage, stage.files("other/"), delimiter="|", header_lines=1)
    assert to_multiset(loader.target.read()) == to_multiset([("z", None)])


def test_load_history_filters_by_table_time_and_error_count(loader, stage, workspace):
    other_loader = replace(loader, target=workspace.table("others"), keep_raw=True)
    loader.load(stage)
    other_loader.load(stage)
    tables = [loader.target, other_loader.target]
    assert values(load_history(tables, min_errors=2), "table_name") == [
        "others",
        "people",
    ]
    assert load_history(tables, since=utc_now() - timedelta(hours=1)).count() == 4
    assert load_history(tables, since=utc_now()).isEmpty()
    assert other_loader.log.raw_records().count() == 5


@pytest.mark.parametrize(
    ("truncate", "loaded", "categories"),
    [
        (False, ["", "🙂🙂"], ["missing", "too_long"]),
        (True, ["", "ab", "🙂🙂"], ["missing"]),
    ],
)
def test_layout_applies_required_columns_defaults_and_max_length(
    workspace, stage, deliver, truncate, loaded, categories
):
    deliver("names.csv", '""', "NULL", "abc", "🙂🙂")
    name_field = Field("name", required=True, max_length=2)
    layout = Layout([name_field], truncate=truncate, defaults={"version": "0"})
    loader = Loader(workspace.table("names"), CSV, layout, OnError.CONTINUE)
    loader.load(stage)
    assert to_multiset(loader.target.read()) == to_multiset(
        (name, 0) for name in loaded
    )
    assert values(loader.log.rejects(), "category") == categories


def test_reconciliation_detects_missing_records(loader, stage, deliver):
    load_result = loader.load(stage)
    reconcile.assert_load_reconciled(loader, stage, load_result)
    deliver("clean.csv", "a,", "b,", "added behind the load's back,")
    with pytest.raises(CheckFailed, match="6 records staged"):
        reconcile.assert_load_reconciled(loader, stage, load_result)


def test_split_by_field_count_writes_each_record_once_after_crash(
    workspace, stage, deliver
):
    deliver("mixed.csv", "a,", '"b,c"', "d,e,f")
    one_field_table, two_field_table, rejects_table = (
        workspace.table(name) for name in ("ones", "twos", "rejects")
    )
    args = (
        stage,
        stage.files(),
        CSV,
        {one_field_table: ["x"], two_field_table: ["x", "y"]},
        rejects_table,
        "batch",
    )
    with crash_on_commit(two_field_table.path):
        split_by_field_count(*args)
    split_by_field_count(*args)
    assert values(one_field_table.read(), "x") == ["b,c"]
    assert to_multiset(two_field_table.read().select("x", "y")) == to_multiset(
        [("a", None)]
    )
    assert values(rejects_table.read(), "rejected_record") == ["d,e,f"]


def test_hidden_and_empty_files_are_loaded_once(loader, stage, deliver):
    for name in ("_b.csv", ".c.csv", "d-10:30.csv"):
        deliver(name, f"{name},")
    deliver("empty.csv")
    assert get_file_statuses(loader, loader.load(stage)).keys() == stage.files().keys()
    assert values(loader.target.read(), "name") == [
        ".c.csv",
        "_b.csv",
        "a",
        "b",
        "c",
        "d-10:30.csv",
    ]
    assert loader.load(stage).files == {}


def test_load_reads_each_line_once_and_numbers_lines_across_splits(
    spark, loader, stage, deliver, configure, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    deliver("large/bad.csv", "header", *map(str, range(2, 2_001)))
    read_count = spark.sparkContext.accumulator(0)
    original_scan = stage.scan
    count_reads_udf = udf(lambda line: read_count.add(1) or line).asNondeterministic()
    monkeypatch.setattr(
        stage,
        "scan",
        lambda *files: original_scan(*files).withColumn(
            "line", count_reads_udf("line")
        ),
    )
    loader.load(stage, stage.files("large/"), header_lines=1)
    assert (
        loader.log.rejects().where("line_no = bigint(rejected_record)").count() == 1_999
    )
    assert read_count.value == 2_000
