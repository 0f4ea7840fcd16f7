import random
from collections import defaultdict
from datetime import date
from functools import partial

import pytest

from quayside.audience import memberships
from quayside.audience.selection import Audience, export_pages, get_profiles
from quayside.frames import create_local_df
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("like_a_cluster")

DAYS = [date(2024, 2, day) for day in (18, 19, 20)]
RNG = random.Random(9)
TOPICS = [
    (
        RNG.choice(["hot", "hot", "hot", "a", "b", "unmapped", None]),
        RNG.choice(["s1", "s2", "S1", None]),
        RNG.choice(DAYS),
    )
    for _ in range(60)
]
ID_MAP = [
    ("hot", ["p", "p", None]),
    ("hot", ["q"]),
    ("a", ["q", "r"]),
    ("b", None),
    (None, ["z"]),
]
MEMBERSHIPS = [
    (day, topic, person_id)
    for email_hash, topic, day in TOPICS
    for mapped_hash, person_ids in ID_MAP
    for person_id in person_ids or ()
    if email_hash == mapped_hash and email_hash is not None
]
PROFILES = [("p", 30), ("p", 31), ("p", 99), ("q", 30), ("r", None), (None, 30)]


@pytest.fixture
def inputs(spark):
    return (
        create_local_df(
            spark, TOPICS, "email_hash string, topic string, event_date date"
        ),
        create_local_df(spark, ID_MAP, "email_hash string, person_ids array<string>"),
    )


def test_duplicates_on_either_join_side_multiply_rows(inputs):
    assert to_multiset(memberships.memberships(*inputs)) == to_multiset(MEMBERSHIPS)


def test_aggregating_before_join_gives_same_counts(inputs):
    groups = defaultdict(list)
    for day, segment, person_id in MEMBERSHIPS:
        groups[day, segment].append(person_id)
    expected = to_multiset(
        (*key, len(person_ids), len(set(person_ids) - {None}))
        for key, person_ids in groups.items()
    )
    post_join_counts_df = memberships.to_membership_counts(
        memberships.memberships(*inputs)
    )
    for counts_df in (
        memberships.build_membership_counts(*inputs),
        post_join_counts_df,
    ):
        assert to_multiset(memberships.aggregate_daily_counts(counts_df)) == expected


def test_audience_size_counts_pairs_and_distinct_people_including_empty_segments(
    spark, inputs
):
    audience = Audience(["s1", "s2", "nobody"], DAYS[1], DAYS[2], "age < 50")
    counts_df = memberships.build_membership_counts(*inputs)
    profiles = create_local_df(spark, PROFILES, "person_id string, age int")

    def compute_expected_size(name, *segments):
        person_ids = [
            person_id
            for day, segment, person_id in MEMBERSHIPS
            for profile_person_id, age in PROFILES
            if segment in segments
            and day >= DAYS[1]
            and person_id
            and person_id == profile_person_id
            if age is not None and age < 50
        ]
        return name, len(person_ids), len(set(person_ids))

    expected = [
        compute_expected_size("s1", "s1"),
        compute_expected_size("s2", "s2"),
        ("nobody", 0, 0),
        compute_expected_size("ALL", "s1", "s2"),
    ]
    assert to_multiset(audience.size(counts_df, profiles)) == to_multiset(expected)
    assert to_multiset(
        get_profiles(audience.people(counts_df, profiles), profiles)
    ) == to_multiset(PROFILES[:4])


def test_export_pages_paginates_profiles_for_given_person_ids(spark):
    person_ids_df = create_local_df(
        spark, zip(["r", "r", "p", None, "unknown"]), "person_id string"
    )
    profiles = create_local_df(spark, PROFILES, "person_id string, age int")
    export = partial(
        export_pages, person_ids_df, profiles, profiles.columns, page_size=3
    )
    expected = [(1, 1, "p", 30), (2, 1, "p", 31), (3, 1, "p", 99), (4, 2, "r", None)]
    assert to_multiset(export()) == to_multiset(expected)
    assert to_multiset(export(page_no=2)) == to_multiset(expected[3:])
