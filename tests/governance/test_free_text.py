"""Evaluate the free-text classifier on held-out columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws

from quayside.frames import read_table
from quayside.plans.tagging import LABELLED_COLUMNS, train_free_text_classifier
from tests.governance.test_classification import make_df_from_columns

UNSEEN_VALUES = {
    "cities": """Chicago Paris Tokyo Houston Phoenix Dallas Austin Columbus Seattle Denver Boston
        Nashville Detroit Portland Memphis Baltimore Milwaukee Tucson Fresno Omaha Atlanta Miami
        Oakland Tulsa Lagos Lima Cairo Madrid Berlin Mumbai""",
    "occupations": """Plumber Dentist Pilot Teacher Nurse Lawyer Baker Farmer Chef Judge Welder
        Cashier Tailor Barber Surgeon Librarian Mechanic Painter Butcher Florist Architect Chemist
        Electrician Carpenter Journalist Musician Janitor Pharmacist Sailor Waiter""",
    "things": """Chair Spoon Brick Table Window Pencil Bottle Ladder Pillow Candle Mirror Basket
        Hammer Carpet Kettle Bucket Blanket Button Drawer Engine Fence Glove Helmet Jacket Lamp
        Needle Plate Rope Shovel Towel""",
}


@pytest.fixture(scope="module")
def table(spark, data_root):
    return lambda name: read_table(spark, str(data_root / "sf0.01"), name)


@pytest.fixture(scope="module")
def classify(table):
    classifier = train_free_text_classifier(
        {name: table(name) for name in LABELLED_COLUMNS}
    )
    return lambda df: {
        row.column_name: row for row in classifier.classify(df).collect()
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "member_log",
            {
                "full_name": "NAME",
                "upper(full_name)": "NAME",
                "split_part(full_address, ', ', 1)": "STREET_ADDRESS",
                "split_part(full_address, ', ', 2)": "CITY",
                "email": None,
                "tier": None,
            },
        ),
        ("part", dict.fromkeys(["p_name", "p_type", "p_brand"])),
        ("page_visits", dict.fromkeys(["title", "url", "string(NULL)"])),
    ],
)
def test_classifies_held_out_columns(table, classify, name, expected):
    predictions = classify(
        table(name).select(*(F.expr(expr).alias(expr) for expr in expected))
    )
    assert {
        column: row.semantic_category for column, row in predictions.items()
    } == expected


def test_unseen_words_are_not_classified_as_names(spark, classify):
    predictions = classify(
        make_df_from_columns(
            spark, {name: words.split() for name, words in UNSEEN_VALUES.items()}
        )
    )
    assert max(row.name_probability for row in predictions.values()) < 0.25


def test_classifies_column_with_single_long_value(table, classify):
    names_df = table("member_log").agg(
        concat_ws(" ", collect_set("full_name")).alias("names")
    )
    assert classify(names_df)["names"].semantic_category == "NAME"


def test_empty_tables_yield_null_category(table):
    empty_tables = {name: table(name).limit(0) for name in LABELLED_COLUMNS}
    prediction = (
        train_free_text_classifier(empty_tables)
        .classify(empty_tables["patient_records"].select("city"))
        .first()
    )
    assert (prediction.column_name, prediction.semantic_category) == ("city", None)
