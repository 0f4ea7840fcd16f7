from datetime import date

import pytest

from quayside.audience.pipeline import MembershipPipeline
from quayside.audience.selection import Audience, AudienceService
from quayside.frames import create_local_df
from tests.support import to_multiset, crash_on_commit

TODAY = date(2024, 2, 28)


def february_date(day):
    return date(2024, 2, day)


@pytest.fixture
def pipeline(spark, workspace):
    id_map_rows = [("h1", ["p", "p", None]), ("h2", ["q"]), ("h3", []), (None, ["r"])]
    id_map = create_local_df(
        spark, id_map_rows, "email_hash string, person_ids array<string>"
    )
    return MembershipPipeline(spark, workspace.root, id_map)


@pytest.fixture
def deliver_topics(deliver):
    def write_topics_file(day, *records):
        deliver(
            f"topics/dt=202402{day}/part.csv.gz", "email_hash,score,topic", *records
        )

    return write_topics_file


def test_daily_run_adds_new_partitions_and_expires_old_ones(
    pipeline, stage, deliver_topics
):
    deliver_topics(20, "h2,high,old")
    deliver_topics(21, "h1,high,s", "H1,high,s", "h3,low,s", ",low,s")
    pipeline.run(stage, february_date(22))
    assert pipeline.members.partitions() == ["2024-02-20", "2024-02-21"]
    deliver_topics(27, "h2")
    pipeline.run(stage, TODAY)
    retained_rows = [
        (february_date(21), "s", person_id) for person_id in ("p", "p", None)
    ]
    assert to_multiset(pipeline.members.read()) == to_multiset(
        [*retained_rows, (february_date(27), None, "q")]
    )
    assert pipeline.raw.read().count() == 6

    versions = pipeline.raw.version(), pipeline.members.version()
    pipeline.run(stage, TODAY)
    assert (pipeline.raw.version(), pipeline.members.version()) == versions


@pytest.mark.parametrize("table", ["raw", "members"])
def test_next_run_recovers_from_crash(pipeline, stage, deliver_topics, table):
    deliver_topics(27, "h2,high,s")
    with crash_on_commit(getattr(pipeline, table).path):
        pipeline.run(stage, TODAY)
    pipeline.run(stage, TODAY)
    assert to_multiset(pipeline.members.read()) == to_multiset(
        [(february_date(27), "s", "q")]
    )


@pytest.mark.parametrize("repeated", [True, False])
def test_interrupted_backfill_overwrites_only_target_partitions(
    pipeline, stage, deliver_topics, repeated
):
    for day in (22, 23, 24):
        deliver_topics(day, "h2,s,wrong")
    pipeline.run(stage, TODAY)
    untouched_files = pipeline.members.read_partitions([february_date(24)]).inputFiles()
    deliver_topics(22, "h2,high,right")
    deliver_topics(23)
    deliver_topics(24, "h2,high,ignored")

    with crash_on_commit(pipeline.members.path):
        pipeline.backfill(stage, [february_date(22), february_date(23)])
    if repeated:
        pipeline.backfill(stage, [february_date(22), february_date(23)])
    pipeline.run(stage, TODAY)

    expected = [(february_date(22), "right", "q"), (february_date(24), "wrong", "q")]
    assert to_multiset(pipeline.members.read()) == to_multiset(expected)
    assert pipeline.raw.partitions() == ["2024-02-22", "2024-02-24"]
    assert (
        pipeline.members.read_partitions([february_date(24)]).inputFiles()
        == untouched_files
    )


def test_audience_service_reflects_added_and_expired_partitions(
    spark, pipeline, stage, deliver_topics
):
    profiles = create_local_df(
        spark, [("p", 30), ("p", 3), ("q", 40)], "person_id string, age int"
    )
    service = AudienceService(pipeline.members, profiles)
    adults = Audience(["s"], february_date(1), TODAY, "age > 17")
    deliver_topics(20, "h1,high,s")
    pipeline.run(stage, february_date(21))
    assert service.count(adults) == (2, 1)
    assert to_multiset(service.export(adults)) == to_multiset([("p", 30), ("p", 3)])
    deliver_topics(27, "h2,high,s")
    pipeline.run(stage, TODAY)
    assert service.count(adults) == (1, 1) and to_multiset(
        service.export(adults)
    ) == to_multiset([("q", 40)])
    assert service.count(Audience(["s"], february_date(1), february_date(2))) == (0, 0)
