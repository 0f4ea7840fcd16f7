"""All addresses and names in these tests are synthetic."""

import random
from datetime import datetime
from itertools import pairwise

from pyspark.sql.functions import udtf

from quayside.audience import contacts, networks, visitors
from quayside.audience.identity import cluster_people
from quayside.frames import create_local_df
from quayside.operators.paging import Cursor
from tests.support import (
    to_multiset,
    compute_expected_clusters,
    crash_on_commit,
    values,
)


def test_clustering_handles_long_chains_skewed_hashes_and_edge_cases(
    spark, like_a_cluster
):
    rng = random.Random(10)
    chain = [f"chain{i:03}" for i in range(200)]
    id_map_rows = [(f"link {a}", [a, b]) for a, b in pairwise(chain)]
    id_map_rows += [("placeholder", [f"crowd{i}"]) for i in range(300)]
    id_map_rows += [
        (f"h{rng.randrange(90)}", [f"p{rng.randrange(90)}"]) for _ in range(100)
    ]
    id_map_rows += [
        ("", ["x", "y"]),
        (None, ["x"]),
        ("alone", ["é", "é", None]),
        ("void", None),
    ]
    id_map = create_local_df(
        spark, id_map_rows, "email_hash string, person_ids array<string>"
    )
    assert to_multiset(cluster_people(id_map)) == to_multiset(
        compute_expected_clusters(id_map_rows)
    )


def test_match_contacts_uses_exact_emails_without_join_fanout(spark, like_a_cluster):
    profiles = create_local_df(
        spark,
        [
            *[
                (
                    "twice",
                    "a@x.example",
                    None,
                    "c@x.example , a@x.example",
                    "b@x.example",
                )
            ]
            * 2,
            ("padded", " a@x.example", "A@x.example", "ba@x.example,,", None),
        ],
        """person_id string, personal_email string, business_email string,
        additional_emails string, programmatic_emails string""",
    )
    emails = ["a@x.example", "a@x.example", "c@x.example", "", None]
    emails_df = create_local_df(spark, [(email,) for email in emails], "email string")
    matched_df = contacts.match_contacts(profiles, emails_df, ["person_id"])
    assert to_multiset(matched_df) == to_multiset(
        [("twice", ["a@x.example", "c@x.example"])] * 2
    )


def test_registered_email_functions_are_callable_from_sql(spark):
    contacts.register_email_functions(spark)
    cleaned_df = spark.sql(
        "SELECT address_no, clean_address(address) FROM personal_addresses(NULL, ', ÉVA@X ')"
    )
    assert to_multiset(cleaned_df) == to_multiset([(0, None), (1, ""), (2, "Éva@x")])


def test_hash_personal_emails_accepts_custom_udtf_and_udf(spark):
    @udtf(returnType="address_no int, address string")
    class SplitAtSemicolons:
        def eval(self, primary_email, additional_emails):
            yield from enumerate([primary_email, *additional_emails.split(";")])

    spark.udtf.register("at_semicolons", SplitAtSemicolons)
    spark.udf.register("folded", lambda address: address.casefold())
    profiles = create_local_df(
        spark,
        [("p", "Straße@x.example", ";B@x.example")],
        "person_id string, personal_email string, additional_emails string",
    )
    hashed_df = contacts.hash_personal_emails(
        profiles, split="at_semicolons", clean="folded"
    )
    expected = [(0, "strasse@x.example"), (2, "b@x.example")]
    assert to_multiset(hashed_df.select("address_no", "email")) == to_multiset(expected)


def test_ip_resolution_counts_distinct_candidates_and_returns_one_profile_row(spark):
    ip_hash_rows = [
        ("ip", ",h1,,h2,h3"),
        ("ip", "h2,h2"),
        (None, "h1"),
        ("padded", " h1"),
    ]
    ip_hashes = create_local_df(
        spark, ip_hash_rows, "ip_address string, hash_list string"
    )
    profiles = create_local_df(
        spark,
        [
            ("h1", "a", 1, "old"),
            ("h2", "a", 2, None),
            ("h2", "b", 1, "b"),
            ("h3", "c", 1, "c"),
        ],
        "email_hash string, person_id string, last_updated int, name string",
    )
    resolved_df = networks.resolve_ip_addresses(
        ip_hashes, profiles, ["name"], leading=2
    )
    assert to_multiset(resolved_df) == to_multiset([("ip", 2, "a", None)])


def test_ip_resolution_counts_skewed_hash_without_join_explosion(spark):
    ids_df = spark.range(100_000)
    ip_hashes = ids_df.selectExpr(
        "string(id) AS ip_address", "'placeholder' AS hash_list"
    )
    profiles = ids_df.selectExpr(
        "'placeholder' AS email_hash", "id AS person_id", "0 last_updated"
    )
    resolved_df = networks.resolve_ip_addresses(ip_hashes, profiles, [])
    assert resolved_df.groupBy("candidate_count").count().collect() == [
        (100_000, 100_000)
    ]


def test_feed_pagination_handles_ties_and_skips_excluded_hash(spark):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 2, 2)
    rows = [(late, "h")] * 3 + [(early, "h"), (None, "h"), (late, "skip"), (late, None)]
    feed = create_local_df(
        spark, rows, "created_at timestamp_ntz, email_hash string"
    ).selectExpr(
        "*", "'f' AS feed_id", "string(NULL) AS partner_uid", "'x' AS pixel_id"
    )
    reader = visitors.FeedReader(feed, "skip", page_size=2)
    cursor = Cursor((late,))
    pages = []
    while cursor is not None:
        pages.append(values(reader.page(cursor), "row_no"))
        cursor = reader.after(cursor)
    assert pages == [[1, 2], [1], []]


def test_merge_resolutions_handles_crash_and_late_arriving_file(
    stage, deliver, workspace
):
    landing = workspace.table("landing", partition_by="delivered_on")
    identities = workspace.keyed_table("identities", "identity_id")
    deliver(
        "resolutions/dt=20240212/a.csv",
        "header",
        "one,,/first",
        'one,,,,,"$1,200"',
        ",,/none",
    )
    visitors.merge_resolutions(stage, landing, identities)
    deliver(
        "resolutions/dt=20240205/z.csv", "header", "one,,/older", "two,2024-02-30,/only"
    )
    with crash_on_commit(identities.path):
        visitors.merge_resolutions(stage, landing, identities)
    visitors.merge_resolutions(stage, landing, identities)
    merged_df = identities.read().select(
        "identity_id", "seen_date", "request_uri", "msrp"
    )
    assert to_multiset(merged_df) == to_multiset(
        [("one", None, None, 1200), ("two", None, "/only", None)]
    )
