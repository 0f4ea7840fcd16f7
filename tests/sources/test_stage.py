import hashlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quayside.sources.external import ExternalTable, FileInventory
from quayside.sources.formats import CSV
from quayside.sources.stage import Stage
from tests.support import to_multiset, get_largest_partition_share, values


def test_filters_files_by_prefix_name_pattern_and_date(stage, deliver):
    paths = [
        "a/dt=20240205/one.csv",
        "a/dt=20240205/one.csv.txt",
        "a/dt=20240206/two.csv",
        "b/x",
    ]
    for path in paths:
        deliver(path, "line")
    assert stage.files() == dict.fromkeys(paths, 5)
    assert list(stage.files("a/dt=20240205/on")) == paths[:2]
    assert list(stage.files(names=["b/x", "missing"])) == ["b/x"]
    assert list(stage.files(pattern=r".*\.csv")) == [paths[0], paths[2]]
    assert list(stage.files(days=[date(2024, 2, 6)])) == [paths[2]]
    assert stage.files("absent/") == {}


def test_preserves_line_numbers_across_input_splits(stage, deliver, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    for path, line_count in {
        "large.csv": 3_000,
        "small.csv": 3,
        "packed.csv.gz": 50,
    }.items():
        deliver(path, *(str(line_no) for line_no in range(1, line_count + 1)))
    lines_df = stage.lines(stage.files())
    assert lines_df.count() == 3_053
    assert lines_df.where("line_no != bigint(line)").isEmpty()
    assert values(lines_df.where("line = '2999'"), "line_no") == [2_999]
    assert get_largest_partition_share(lines_df) < 0.2


@pytest.mark.parametrize(("written", "declared"), [("\r\n", None), ("|", "|")])
def test_reads_crlf_and_custom_line_separators(stage, deliver, written, declared):
    deliver("file", "a", "", "b", line_end=written)
    lines_df = stage.lines(stage.files(), declared).select("line_no", "line")
    assert to_multiset(lines_df) == to_multiset([(1, "a"), (2, ""), (3, "b")])


@pytest.mark.parametrize("count", [2, 3, 7])
def test_paginated_listing_returns_all_files(stage, deliver, monkeypatch, count):
    monkeypatch.setattr("quayside.sources.stage._LISTED_AT_ONCE", 3)
    paths = [f"{i % 2}/{i}.csv" for i in range(count)]
    for path in paths:
        deliver(path, "line")
    assert values(stage.listing(), "file_path") == sorted(paths)


def test_lists_reads_and_hashes_files_with_special_names(spark, stage, deliver):
    paths = [
        "a b+c.csv",
        "_b.csv.gz",
        ".c.csv",
        "a-10:30.csv",
        "_late/d 100%+.csv",
        "e; length=1",
    ]
    for path in [*paths, "_SUCCESS", "_temporary/part", "f.csv._COPYING_"]:
        deliver(path, "first", path)
    deliver("empty.csv")
    files = stage.files()
    assert list(files) == sorted([*paths, "empty.csv"])
    assert to_multiset(stage.lines(files).where("line_no = 2")) == to_multiset(
        (path, 2, path) for path in paths
    )
    digests = {
        path: hashlib.md5(Path(stage.root, path).read_bytes()).hexdigest()
        for path in files
    }
    checksums_df = stage.with_checksums(stage.listing())
    assert dict(checksums_df.select("file_path", "md5").collect()) == digests
    assert len(Stage(spark, stage.root, ignored="").files()) == len(files) + 3


def test_inventory_detects_new_updated_and_removed_files(stage, deliver, workspace):
    inventory = FileInventory(workspace.table("files"))
    for name in ("same", "changed", "gone", "emptied"):
        deliver(name, "old")
    assert values(inventory.refresh(stage), "status") == ["new"] * 4
    Path(stage.root, "gone").unlink()
    deliver("emptied")
    for name, line in {"same": "old", "changed": "new", "added": "old"}.items():
        deliver(name, line)
    statuses = dict(inventory.refresh(stage).select("file_path", "status").collect())
    assert statuses == dict(
        same="unchanged",
        changed="updated",
        emptied="updated",
        gone="removed",
        added="new",
    )


def test_external_table_reads_only_refreshed_files_and_prunes_by_date(
    stage, deliver, workspace
):
    inventory = FileInventory(workspace.table("files"), by_content=False)
    table = ExternalTable(
        stage, "", CSV, 2, {"amount": col("c2").try_cast("int")}, inventory
    )
    deliver("dt=20240205/a.csv", "a,1")
    table.refresh()
    deliver("dt=20240206/b.csv", "b,x", "c")
    assert values(table.read(), "c1") == ["a"]
    table.refresh()
    recent_df = table.read(col("delivered_on") > date(2024, 2, 5))
    assert to_multiset(recent_df.select("c1", "c2", "amount")) == to_multiset(
        [("b", "x", None), ("c", None, None)]
    )
    assert [Path(file).name for file in recent_df.inputFiles()] == ["b.csv"]
