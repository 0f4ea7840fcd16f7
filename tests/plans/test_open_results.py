"""Tests for plans with no SQL equivalent, using brute-force references or invariant checks."""

import json
import math
import re
import socket
from collections import Counter
from contextlib import suppress
from datetime import date, datetime
from itertools import pairwise, starmap
from xml.etree import ElementTree

import numpy as np

from quayside.governance import rules
from quayside.plans import (
    access,
    audiences,
    document_loads,
    layout,
    networks,
    profiling,
    tabular_loads,
    tagging,
)
from quayside.plans import fragments as sql
from quayside.plans.catalog import PLANS, get_equivalent_sql
from tests.support import to_multiset, compute_expected_clusters


def fetch_all(duck, query):
    return duck.sql(query).fetchall()


def is_within_binomial_tolerance(sampled, total, fraction):
    return abs(sampled - fraction * total) <= 1 + 4 * math.sqrt(
        total * fraction * (1 - fraction)
    )


def test_every_plan_without_sql_has_a_test():
    required_tests = {f"test_{name}" for name in PLANS if not get_equivalent_sql(name)}
    assert required_tests <= set(globals())


def test_identity_clusters(spark, data_dir, duck):
    expected = compute_expected_clusters(
        fetch_all(duck, "SELECT email_hash, person_ids FROM id_map")
    )
    assert to_multiset(audiences.identity_clusters(spark, data_dir)) == to_multiset(
        expected
    )


def test_segment_reach_estimate(spark, data_dir, duck):
    query = f"""
        SELECT segment, count(*), count(DISTINCT person_id) FROM ({sql.MEMBERSHIPS})
        WHERE event_date BETWEEN '2024-02-19' AND '2024-02-25' AND COLUMNS(*) IS NOT NULL
        GROUP BY ALL
    """
    estimates = sorted(audiences.segment_reach_estimate(spark, data_dir).collect())
    for row, (*exact, person_count) in zip(
        estimates, sorted(fetch_all(duck, query)), strict=True
    ):
        assert [row.segment, row.memberships] == exact
        assert abs(row.people_estimate - person_count) <= max(2, 0.05 * person_count)
        assert 1 <= row.people_estimate <= row.memberships


def test_cardinality_estimate(spark, data_dir, duck):
    query = f"""
        SELECT table_name, column_name, count(*), count(value), count(DISTINCT value)
        FROM ({sql.cells("topic_feed", "person_profiles")}) GROUP BY ALL
    """
    estimates = sorted(profiling.cardinality_estimate(spark, data_dir).collect())
    for row, exact in zip(estimates, sorted(fetch_all(duck, query)), strict=True):
        assert row[:-1] == exact[:-1]
        assert abs(row.distinct_estimate - exact[-1]) <= max(2, 0.05 * exact[-1])


def test_ip_network_summary(spark, data_dir, duck):
    def to_cidr(address):
        family, prefix_bytes = (
            (socket.AF_INET6, 6) if ":" in address else (socket.AF_INET, 3)
        )
        packed = socket.inet_pton(family, address)
        return f"{socket.inet_ntop(family, packed[:prefix_bytes].ljust(len(packed), bytes(1)))}/{prefix_bytes * 8}"

    addresses = fetch_all(
        duck, "SELECT DISTINCT ip_address FROM ip_hashes WHERE ip_address NOTNULL"
    )
    summary_df = networks.ip_network_summary(spark, data_dir).where(
        "network IS NOT NULL"
    )
    expected = Counter(to_cidr(address) for (address,) in addresses)
    assert dict(summary_df.select("network", "addresses").collect()) == expected


def test_auction_xml_load(spark, data_dir, duck):
    def parse_child(announcement, tag, pattern, convert):
        text = (announcement.findtext(tag) or "").strip()
        return convert(text) if re.fullmatch(pattern, text) else None

    expected = []
    number_pattern = r"-?[0-9]+(\.[0-9]+)?"
    for (line,) in fetch_all(
        duck, f"SELECT line_text FROM ({sql.records('auctions/')})"
    ):
        try:
            announcements = ElementTree.fromstring(line).findall("AuctionAnnouncement")
        except ElementTree.ParseError:
            continue
        expected += [
            (
                index,
                parse_child(item, "SecurityType", ".+", str),
                parse_child(
                    item, "MaturityDate", r"\d{4}-\d\d-\d\d", date.fromisoformat
                ),
                parse_child(item, "OfferingAmount", number_pattern, float),
                parse_child(item, "MatureSecurityAmount", number_pattern, float),
            )
            for index, item in enumerate(announcements)
        ]
    assert to_multiset(document_loads.auction_xml_load(spark, data_dir)) == to_multiset(
        expected
    )


def fetch_staged_files(duck, table):
    content_expr = "string_agg(line_text || chr(10), '' ORDER BY line_no)"
    return fetch_all(
        duck, f"SELECT file_path, {content_expr} FROM {table} GROUP BY ALL"
    )


def test_document_file_load(spark, data_dir, duck):
    def extract_text(value, *path):
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )

    def parse_persons(content):
        document = json.loads(content)
        for person in document if isinstance(document, list) else [document]:
            if isinstance(person, dict):
                children = person.get("children")
                names = (
                    [extract_text(child, "name") for child in children]
                    if type(children) is list
                    else None
                )
                area_code = extract_text(person, "phoneNumber", "areaCode")
                yield extract_text(person, "fullName"), area_code, names, *[None] * 4

    def parse_date(text):
        for pattern in ("%Y-%m-%d", "%m/%d/%Y"):
            with suppress(ValueError):
                return datetime.strptime(text, pattern).date()

    def parse_announcements(content):
        for item in ElementTree.fromstring(content.lstrip()).findall(
            "AuctionAnnouncement"
        ):
            tags = ("SecurityType", "MaturityDate", "OfferingAmount", "Remarks")
            security_type, maturity, amount, remarks = (
                (item.findtext(tag) or "").strip() for tag in tags
            )
            amount = (
                float(amount) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", amount) else None
            )
            yield None, None, None, security_type or None, parse_date(
                maturity
            ), amount, remarks or None

    expected = []
    for path, content in fetch_staged_files(duck, "staged_documents"):
        parse = (
            parse_persons if path.startswith("family_docs/") else parse_announcements
        )
        try:
            records, status = list(parse(content)), "empty"
        except (ValueError, ElementTree.ParseError):
            records, status = [], "rejected"
        loaded_rows = [
            (path, "loaded", index, *record) for index, record in enumerate(records)
        ]
        expected += loaded_rows or [(path, status, *[None] * 8)]
    assert to_multiset(
        document_loads.document_file_load(spark, data_dir)
    ) == to_multiset(expected)


def test_escaped_csv_load(spark, data_dir, duck):
    def split_records(content):
        line_no, start_line, fields = 2, 2, [[]]
        for token in re.findall(r"(?s)\\?.", content.partition("\n")[2] + "\n"):
            line_no += token.endswith("\n")
            if token == "\n":
                yield start_line, fields
                start_line, fields = line_no, [[]]
            elif token == ",":
                fields.append([])
            else:
                fields[-1].append(token)

    def parse_field(tokens, field_spec):
        non_blank_indices = [
            index for index, token in enumerate(tokens) if token not in " \t"
        ]
        tokens = (
            non_blank_indices
            and tokens[non_blank_indices[0] : non_blank_indices[-1] + 1]
        )
        if "".join(tokens) in ("", r"\N", "NULL", "null"):
            return None
        pattern, convert = field_spec
        if not re.fullmatch(
            pattern, text := "".join(token[-1] for token in tokens), re.A | re.S
        ):
            raise ValueError(text)
        return convert(text)

    int_spec = (r"-?\d+", lambda digits: int(np.int64(int(digits))))
    str_spec = (".*", str)
    date_spec = r"\d\d/\d\d/\d{4}", lambda s: datetime.strptime(s, "%d/%m/%Y").date()
    timestamp_spec = date_spec[0] + r" \d\d:\d\d:\d\d", lambda s: datetime.strptime(
        s, "%d/%m/%Y %H:%M:%S"
    )
    field_specs = [
        int_spec,
        str_spec,
        str_spec,
        str_spec,
        int_spec,
        date_spec,
        timestamp_spec,
        str_spec,
    ]
    expected = []
    for path, content in fetch_staged_files(duck, "staged_escaped"):
        for line_no, fields in split_records(content):
            with suppress(ValueError, OverflowError):
                expected.append(
                    (
                        path,
                        line_no,
                        *starmap(parse_field, zip(fields, field_specs, strict=True)),
                    )
                )
    assert to_multiset(tabular_loads.escaped_csv_load(spark, data_dir)) == to_multiset(
        expected
    )


def test_equality_search_prunes_most_files(spark, data_root):
    result_df = layout.point_lookup_search(spark, str(data_root / "sf0.1"))
    assert 0 < len(result_df.where("search_kind = 'equality'").inputFiles()) < 64 / 3


def test_patient_secure_extract(spark, data_dir, duck):
    masked_pairs = "('AA/4', 'DU/9', 'GV/33', 'MH/55', 'NP/56', 'OT/9', 'TT/4')"
    query = f"""
        SELECT * REPLACE (
            if(place_code IN (4, 9, 33, 55, 56), NULL, address_line) AS address_line,
            if(state_code || '/' || place_code IN {masked_pairs}, 'XX', state_code) AS state_code
        )
        FROM (SELECT {", ".join(rules.EXTRACT_COLUMNS)} FROM patient_records) ORDER BY record_id
    """
    extract_rows = (
        access.patient_secure_extract(spark, data_dir).orderBy("record_id").collect()
    )
    for row, unshifted_row in zip(extract_rows, fetch_all(duck, query), strict=True):
        for actual, unshifted in zip(row, unshifted_row, strict=True):
            if isinstance(unshifted, date) and row.diagnosis in rules.HIDDEN_DIAGNOSES:
                assert 5 <= (actual - unshifted).days <= 14
            else:
                assert actual == unshifted


def test_free_text_classification(spark, data_dir):
    result_df = tagging.free_text_classification(spark, data_dir).dropna(
        subset="semantic_category"
    )
    assert to_multiset(
        result_df.select("table_name", "column_name", "semantic_category")
    ) == to_multiset(
        [
            ("person_profiles", "first_name", "NAME"),
            ("person_profiles", "last_name", "NAME"),
            ("person_profiles", "city", "CITY"),
            ("person_profiles", "job_title", "OCCUPATION"),
            ("patient_records", "patient_name", "NAME"),
            ("patient_records", "address_line", "STREET_ADDRESS"),
            ("patient_records", "city", "CITY"),
        ]
    )


def test_row_fingerprint(spark, data_dir, duck):
    hashed_df = profiling.row_fingerprint(spark, data_dir)
    source_rows = to_multiset(fetch_all(duck, "FROM pixel_feed"))
    assert to_multiset(hashed_df.drop("row_hash")) == source_rows
    assert (
        len(to_multiset(hashed_df))
        == len(to_multiset(hashed_df.select("row_hash")))
        == len(source_rows)
    )


def test_clustered_write(spark, data_dir, duck):
    file_ranges = layout.clustered_write(spark, data_dir).collect()
    file_ranges.sort(key=lambda row: (row.event_date, row.topic is None, row.topic))
    counts = fetch_all(
        duck, "SELECT event_date, topic, count(*) FROM topic_feed GROUP BY ALL"
    )
    assert to_multiset(row[:3] for row in file_ranges) == to_multiset(counts)
    assert all(
        prev.last_file <= curr.first_file for prev, curr in pairwise(file_ranges)
    )
    assert file_ranges[0].first_file == 1 < file_ranges[-1].last_file


def test_row_sample(spark, data_dir, duck):
    sample = to_multiset(layout.row_sample(spark, data_dir))
    source_rows = to_multiset(fetch_all(duck, "FROM topic_feed"))
    assert sample <= source_rows and is_within_binomial_tolerance(
        sample.total(), source_rows.total(), 0.03
    )
    assert to_multiset(layout.row_sample(spark, data_dir)) == sample


def test_join_sample(spark, data_dir, duck):
    sample_df = layout.join_sample(spark, data_dir)
    columns = ", ".join(sample_df.columns)
    query = f"SELECT {columns} FROM orders JOIN customer ON o_custkey = c_custkey"
    joined_rows = to_multiset(fetch_all(duck, query))
    assert to_multiset(sample_df) <= joined_rows and is_within_binomial_tolerance(
        sample_df.count(), joined_rows.total(), 0.05
    )


def test_block_sample(spark, data_dir, duck):
    sample = layout.block_sample(spark, data_dir).collect()
    source_rows = fetch_all(duck, "FROM topic_feed")
    sampled_blocks = {row.loaded_at for row in sample}
    assert to_multiset(sample) == to_multiset(
        row for row in source_rows if row[-1] in sampled_blocks
    )
    assert is_within_binomial_tolerance(
        len(sampled_blocks), len({row[-1] for row in source_rows}), 0.1
    )
