import random
import textwrap

import pytest

from quayside.llm.licenses import TEMPLATES, LicenseScanner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import to_multiset

NO_MATCH_RESULT = (0, None, None, "", "", 0.0)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filtered_matches_equal_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_words(max_words):
        return rng.choices(vocabulary, range(1, 31), k=rng.randint(1, max_words))

    templates = [set(sample_words(12)) for _ in range(15)]
    texts = [[sample_words(25) + ["other"] for _ in range(4)] for _ in range(80)]
    expected = [
        (doc_id, block, template_id, containment)
        for doc_id, lines in enumerate(texts)
        for block, line in enumerate(lines)
        for template_id, template in enumerate(templates)
        if (containment := len(template & set(line)) / len(template)) >= threshold
    ]
    scanner = LicenseScanner(
        [("any", " ".join(words)) for words in templates], threshold=threshold
    )
    matches_df = scanner.matches(
        documents(spark, ["\n".join(map(" ".join, lines)) for lines in texts])
    )
    assert expected and to_multiset(matches_df.drop("label", "shared")) == to_multiset(
        expected
    )


def test_scan_combines_phrase_and_template_matches(spark):
    expected = {
        None: (0, *NO_MATCH_RESULT),
        "": (0, *NO_MATCH_RESULT),
        "MIT-License; mit\n_LICENSE": (4, 2, 0, 2, "mit", "mit", 1.0),
        "submit license, MİT license, mit licenseé, mit": (7, *NO_MATCH_RESULT),
        "x General Public License or Apache License": (
            7,
            2,
            1,
            5,
            "apache,gpl",
            "apache,gpl",
            1.0,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1.0),
        "Licensed under CC BY 4.0.": (6, 0, None, None, "", "cc-by", 1.0),
        "under CC BY-SA 4.0": (6, 0, None, None, "", "cc-by-sa", 6 / 7),
        "All rights\nreserved": (3, 0, None, None, "", "proprietary", 1.0),
        "All rights reserved. MIT License": (5, 1, 3, 3, "mit", "mit,proprietary", 1.0),
        generate_text(1, 200_000)
        + " mit license": (200_002, 1, 200_000, 200_000, "mit", "mit", 1.0),
    }
    actual = collect_sorted_by_id(LicenseScanner().scan(documents(spark, expected)))
    assert [row[1:] for row in actual] == list(expected.values())


def test_detects_wrapped_notices_and_separates_adjacent_notices(spark):
    # These notices are synthetic, based on the standard wording of each license.
    expected = {
        "# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation": ("gpl,lgpl", 1.0),
        "This work is licensed under a Creative Commons\r\n\r\n"
        "Attribution-NonCommercial 4.0 International License.": ("cc-by-nc", 1.0),
        "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0": (
            "cc-by,cc-by-nc",
            1.0,
        ),
        f"All rights {generate_text(1, 40)}\n{generate_text(2, 40)} reserved": (
            "",
            0.0,
        ),
    }
    actual = collect_sorted_by_id(LicenseScanner().scan(documents(spark, expected)))
    assert [(row.labels, row.score) for row in actual] == list(expected.values())


def test_scan_is_independent_of_line_width(spark):
    widths = [1_000, *range(1, 80, 3)]
    texts = [
        textwrap.fill(
            f"{generate_text(1, 20)} {notice} {generate_text(2, 20)}",
            width,
            break_long_words=False,
        )
        for width in widths
        for _, notice in TEMPLATES
    ]
    actual = collect_sorted_by_id(LicenseScanner().scan(documents(spark, texts)))
    assert all(
        label in row.labels.split(",") for (label, _), row in zip(TEMPLATES, actual)
    )
    assert [row[1:] for row in actual] == [
        row[1:] for row in actual[: len(TEMPLATES)]
    ] * len(widths)


def test_scan_handles_edge_cases_duplicate_rows_and_empty_input(spark):
    df = documents(spark, ["All rights reserved", *EDGE_CASE_TEXTS])
    actual = collect_sorted_by_id(LicenseScanner().scan(df.union(df)))
    assert [row.labels for row in actual] == ["proprietary"] * 2 + [""] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert LicenseScanner().scan(documents(spark, [])).collect() == []


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="at least one word"):
        LicenseScanner([("empty", "...")])
