import math
import random
import shutil
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from quayside.frames import create_local_df
from quayside.operators import clustering
from quayside.operators.lookup import FileLookupIndex
from quayside.operators.sampling import sample_by_row_hash, sample_rows
from tests.support import to_multiset, values


def test_overlap_and_depth_match_brute_force(spark, like_a_cluster):
    rng = random.Random(7)
    starts = [rng.randint(0, 150) for _ in range(120)]
    ranges = [(low, low + rng.choice([0, 0, 1, 5, 40])) for low in starts]

    def compute_expected_metrics(low, high):
        overlaps = sum(start <= high and low <= end for start, end in ranges) - 1
        depths = [
            sum(start <= point <= end for start, end in ranges)
            for point in range(low, high + 1)
        ]
        return low == high, overlaps, max(depths)

    file_ranges = [(file_id, *bounds) for file_id, bounds in enumerate(ranges)]
    ranges_df = create_local_df(spark, file_ranges, "file int, low int, high int")
    result_df = clustering.compute_overlap_and_depth(ranges_df)
    assert to_multiset(result_df) == to_multiset(
        (file_id, *compute_expected_metrics(low, high))
        for file_id, low, high in file_ranges
    )


def test_clustered_write_reduces_clustering_depth_to_one(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(8_000).repartition(8))

    def get_depth_stats():
        report_df = clustering.report(
            {"id": clustering.compute_file_ranges(table.read(), "id")}
        )
        return to_multiset(
            report_df.select("depth", "files_at_depth", "average_overlaps")
        )

    assert get_depth_stats() == to_multiset([(8, 8, 7.0)])
    clustering.write_clustered(table.read(), table, [-col("id")], files=4)
    assert get_depth_stats() == to_multiset([(1, 4, 0.0)])


def test_hot_key_spans_adjacent_files(spark, workspace):
    table = workspace.table("skewed")
    df = spark.range(6_000).selectExpr("if(id % 2 = 0, 5, nullif(id % 10, 3)) AS key")
    clustering.write_clustered(df, table, ["key"], files=6)
    spans = (
        clustering.read_with_file_number(table)
        .groupBy("key")
        .agg(F.min("file_number").alias("first"), F.max("file_number").alias("last"))
        .orderBy(asc_nulls_last("key"))
        .collect()
    )
    assert all(
        prev_span.last <= next_span.first for prev_span, next_span in pairwise(spans)
    )
    assert max(span.last - span.first for span in spans) >= 2
    assert to_multiset(table.read()) == to_multiset(df)


def test_index_lookups_match_full_scan_and_prune_files(spark, workspace):
    table = workspace.table("visits")
    index = FileLookupIndex(
        table, workspace.table("lookup"), equality=["id"], substring=["url"]
    )

    def add_file(*rows):
        table.append(create_local_df(spark, rows, "id int, url string").coalesce(1))

    add_file((1, "/home?ref=a"), (1, "/home?ref=a"), (None, None))
    add_file((2, "/x" * 5_000 + "/🙂z"), (3, ""))
    index.refresh()
    add_file((4, "/HOME?ref=b"))

    result = index.equal_to("id", [1, 99, None])
    assert (values(result.rows, "id"), result.files_read, result.files_total) == (
        [1, 1],
        1,
        3,
    )
    for substring, expected_files_read in {
        "ref=": 2,
        "home": 1,
        "🙂z": 1,
        "z": 1,
        "absent": 0,
        "": 3,
    }.items():
        result = index.containing("url", substring)
        assert to_multiset(result.rows) == to_multiset(
            table.read().where(col("url").contains(substring))
        )
        assert result.files_read == expected_files_read


def test_duplicate_rows_are_sampled_independently_and_deterministically(
    spark, workspace, configure
):
    duplicates_df = workspace.store(
        "copies", spark.range(40_000).selectExpr("id % 2 AS key")
    )
    sample = to_multiset(sample_rows(duplicates_df, 10, seed=1))
    assert all(abs(sample[key,] - 2_000) < 5 * math.sqrt(1_800) for key in (0, 1))
    assert to_multiset(sample_rows(duplicates_df, 10, seed=2)) != sample
    configure({"spark.sql.files.maxPartitionBytes": 500})
    assert to_multiset(sample_rows(duplicates_df, 10, seed=1)) == sample
    assert [
        sample_rows(duplicates_df, percent, seed=1).count() for percent in (0, 100)
    ] == [0, 40_000]


def test_row_hash_sample_is_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = to_multiset(sample_by_row_hash(df, 5, seed=1))
    assert abs(sample.total() - 1_000) < 5 * math.sqrt(950)
    assert to_multiset(sample_by_row_hash(df.repartition(3), 5, seed=1)) == sample
