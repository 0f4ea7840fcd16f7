"""Person documents with nested children and cities, stored as variants and flattened on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, posexplode, size

from quayside.functions import json_values
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout
from quayside.sources.formats import JsonFormat


def build_families_feed(strip_nulls: bool = False) -> Feed:
    """Build a feed that stores one ``person`` variant per top-level object or outer array element.

    ``strip_nulls`` drops fields whose value is null.
    """

    def parse_persons(line: Column) -> Column:
        cleaned_line = json_values.drop_null_fields(line) if strip_nulls else line
        return json_values.documents(cleaned_line)

    layout = Layout(
        [Field("persons", parse_persons, source="$")],
        transform=lambda df: df.select(explode("persons").alias("person")),
    )
    return Feed("families/", JsonFormat(outer_arrays=True), layout)


def children(persons: DataFrame) -> DataFrame:
    """Return one row per child, with the parent's name and area code."""
    parent, child = col("person"), col("child")
    parents_df = persons.select(
        json_values.text(parent, "$.fullName").alias("parent_name"),
        json_values.text(parent, "$.phoneNumber.areaCode").alias("area_code"),
        json_values.get_array_elements(parent, "$.children").alias("children"),
    )
    flattened_df = parents_df.withColumn("child_count", size("children")).select(
        "parent_name",
        "area_code",
        "child_count",
        posexplode("children").alias("child_index", "child"),
    )
    child_columns = {
        f"child_{name}": json_values.text(child, f"$.{name}")
        for name in ("name", "gender", "age")
    }
    return flattened_df.withColumns(child_columns).drop("child")


def aggregate_years_by_city(persons: DataFrame) -> DataFrame:
    """Return stays, years_lived, first_year and last_year per city_name."""
    stay = col("stay")
    stays_df = persons.select(
        explode(json_values.get_array_elements(col("person"), "$.citiesLived")).alias(
            "stay"
        )
    )
    years_df = stays_df.select(
        json_values.text(stay, "$.cityName").alias("city_name"),
        posexplode(json_values.get_array_elements(stay, "$.yearsLived")).alias(
            "place", "year"
        ),
    ).withColumn("year", json_values.whole_number(col("year")))
    return years_df.groupBy("city_name").agg(
        count_if(col("place") == 0).alias("stays"),
        count("*").alias("years_lived"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
