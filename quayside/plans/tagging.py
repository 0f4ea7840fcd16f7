"""Tagging and classification of columns that hold personal data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from quayside.feeds.tabular import MIXED_FOLDER, MIXED_LAYOUTS, POPULATION
from quayside.frames import read_table, union_with_label, get_string_columns
from quayside.governance import free_text
from quayside.governance.classification import (
    build_tags_from_certain_suggestions,
    classify,
    is_certain,
)
from quayside.governance.sensitive import build_column_name_categories, scan_columns
from quayside.governance.tags import TagStore
from quayside.plans import fragments as sql
from quayside.plans.staging import read_archived_lines
from quayside.sources.archive import unpack_to_stage
from quayside.sources.formats import CSV_WITH_HEADER
from quayside.tables.workspace import Workspace

# Database, schema and name of the table whose columns are tagged.
PROFILES_TABLE_PATH = ("warehouse", "audience", "person_profiles")

# Training labels assigned by a data steward, by table and column. None marks any other text.
LABELLED_COLUMNS = {
    "person_profiles": {
        "first_name": free_text.NAME,
        "last_name": free_text.NAME,
        "city": free_text.CITY,
        "job_title": free_text.OCCUPATION,
        "company_name": None,
        "company_description": None,
        "personal_email": None,
        "mobile_phone": None,
        "zip_code": None,
    },
    "patient_records": {"address_line": free_text.STREET_ADDRESS},
}


def _classify_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TagStore]:
    workspace = Workspace(spark)
    profiles_df = read_table(spark, data_dir, "person_profiles")
    suggestions_df = classify(
        profiles_df.select(*get_string_columns(profiles_df), "exact_age")
    )
    suggestions_df = workspace.store("classifications", suggestions_df)
    tag_store = TagStore(spark, workspace.path("tags"))
    tag_store.add_missing(
        build_tags_from_certain_suggestions(suggestions_df, PROFILES_TABLE_PATH)
    )
    return suggestions_df, tag_store


def column_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each profile column from its values, and auto-tag certain matches.

    The probability is the fraction of non-null values that match the category's pattern. Only
    columns with probability 1.00 are tagged without review. Existing tags are never overwritten.
    """
    suggestions_df, _ = _classify_profiles(spark, data_dir)
    return suggestions_df.withColumn("auto_tagged", is_certain())


COLUMN_CLASSIFICATION_SQL = f"""
    WITH tested AS (
        SELECT column_name, unnest([
            {{'name': 'AGE', 'fits': value ~ '^[0-9]{{1,3}}$' AND try_cast(value AS INT) <= 120}},
            {{'name': 'EMAIL', 'fits': value ~ '^[^@ ,]+@[^@ ,]+$'}},
            {{'name': 'GENDER', 'fits': value IN ('F', 'M', 'U')}},
            {{
                'name': 'PHONE_NUMBER',
                'fits': value ~ '^([0-9]{{3}}-){{2}}[0-9]{{4}}$' OR value ~ '^[+][0-9]{{11}}$'
            }},
            {{'name': 'POSTAL_CODE', 'fits': value ~ '^[0-9]{{5}}$'}},
            {{'name': 'URL', 'fits': value LIKE 'http://%' OR value LIKE 'https://%'}}
        ], recursive := true)
        FROM ({sql.cells("person_profiles")})
        WHERE column_name NOT IN ('consumer_id', 'last_updated')
    ), shares AS (
        SELECT column_name, name, count(*) FILTER (fits) AS fitting, count(fits) AS filled
        FROM tested GROUP BY ALL
    ), ranked AS (
        SELECT
            column_name,
            list(name ORDER BY fitting DESC, name) FILTER (fitting > 0.15 * filled) AS names,
            {sql.divide_and_round("max(fitting) FILTER (fitting > 0.15 * filled)", "max(filled)")}
                AS share
        FROM shares GROUP BY ALL
    )
    SELECT
        column_name,
        names[1] AS semantic_category,
        CASE
            WHEN names[1] IN ('EMAIL', 'PHONE_NUMBER', 'URL') THEN 'IDENTIFIER'
            WHEN names[1] IS NOT NULL THEN 'QUASI_IDENTIFIER'
        END AS privacy_category,
        share::DECIMAL(3,2) AS probability,
        if(share < 0.80, list_sort(names[2:]), []) AS alternates,
        coalesce(share = 1, false) AS auto_tagged
    FROM ranked
"""


def auto_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags applied automatically to profile columns classified with probability 1.00."""
    _, tag_store = _classify_profiles(spark, data_dir)
    return tag_store.assignments().selectExpr(
        "object_path[3] AS column_name", "tag_name", "tag_value"
    )


AUTO_TAG_SQL = f"""
    SELECT column_name, tag_name, tag_value
    FROM ({COLUMN_CLASSIFICATION_SQL})
    UNPIVOT (tag_value FOR tag_name IN (semantic_category, privacy_category))
    WHERE auto_tagged
"""


def sensitive_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan two tables and two deliveries for salaries, birth dates, countries and coordinates.

    Salaries are sensitive on their own; the others are quasi-identifiers. Returns every column with
    its category, if any. Columns with probability 1.00 are tagged to make them searchable.
    """
    workspace = Workspace(spark)
    population_lines_df, mixed_lines_df = (
        read_archived_lines(spark, data_dir, folder)
        for folder in (POPULATION.folder, MIXED_FOLDER)
    )
    stage = unpack_to_stage(population_lines_df.union(mixed_lines_df), workspace)
    countries_df = CSV_WITH_HEADER.read(stage, POPULATION.files(stage))
    staff_df = CSV_WITH_HEADER.read(stage, stage.files(MIXED_FOLDER))
    tables = {
        "patient_records": read_table(spark, data_dir, "patient_records"),
        "page_visits": read_table(spark, data_dir, "page_visits"),
        "population": countries_df.selectExpr("record[0] AS country"),
        "staff": staff_df.where(
            size("record") == len(MIXED_LAYOUTS["staff"])
        ).selectExpr(
            "record[10] AS birth_date",
            "record[14] AS join_date",
            "record[25] AS salary",
        ),
    }
    categories = build_column_name_categories(today=date(2024, 2, 29))
    scan_results = {name: scan_columns(df, categories) for name, df in tables.items()}
    findings_df = workspace.store(
        "findings", union_with_label("table_name", scan_results).drop("alternates")
    )
    tag_store = TagStore(spark, workspace.path("tags"))
    tag_store.add_missing(
        build_tags_from_certain_suggestions(
            findings_df, ("warehouse", "scanned", col("table_name"))
        )
    )
    return findings_df


SENSITIVE_COLUMN_SCAN_SQL = f"""
    WITH staff AS (FROM ({sql.csv_records_sql(MIXED_FOLDER)}) WHERE len(f) = 37),
    cells(table_name, column_name, value) AS (
        {sql.cells("patient_records", "page_visits")}
        UNION ALL SELECT 'population', 'country', f[1] FROM ({sql.csv_records_sql(POPULATION.folder)})
            WHERE file_path LIKE '%.csv'
        UNION ALL SELECT 'staff', 'birth_date', f[11] FROM staff
        UNION ALL SELECT 'staff', 'join_date', f[15] FROM staff
        UNION ALL SELECT 'staff', 'salary', f[26] FROM staff
    ), judged AS (
        SELECT *, CASE
            WHEN column_name = 'salary' AND {sql.number("value")} > 0 THEN 'SALARY'
            WHEN column_name = 'birth_date'
                AND {sql.day("value")} BETWEEN '1900-01-01' AND '2024-02-29' THEN 'DATE_OF_BIRTH'
            WHEN column_name = 'country' AND regexp_full_match(value, '[^0-9]+') THEN 'COUNTRY'
            WHEN column_name = 'lat' AND abs(try_cast(value AS DOUBLE)) <= 90 THEN 'LATITUDE'
            WHEN column_name = 'lon' AND abs(try_cast(value AS DOUBLE)) <= 180 THEN 'LONGITUDE'
        END AS category
        FROM cells
    )
    SELECT
        table_name,
        column_name,
        if(count(category) > 0.15 * count(value), max(category), NULL) AS semantic_category,
        CASE semantic_category = 'SALARY'
            WHEN true THEN 'SENSITIVE' WHEN false THEN 'QUASI_IDENTIFIER'
        END AS privacy_category,
        if(
            semantic_category IS NULL, NULL, {sql.divide_and_round("count(category)", "count(value)")}
        )::DECIMAL(3,2) AS probability
    FROM judged
    GROUP BY table_name, column_name
"""


def train_free_text_classifier(
    tables: Mapping[str, DataFrame],
) -> free_text.FreeTextClassifier:
    """Fit the classifier on the columns listed in ``LABELLED_COLUMNS``."""
    return free_text.FreeTextClassifier.fit(
        (tables[table_name].select(column_name), category)
        for table_name, column_labels in LABELLED_COLUMNS.items()
        for column_name, category in column_labels.items()
    )


def free_text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect text columns that hold names, street addresses, cities or occupations.

    This personal data has no fixed pattern, so a model is trained on ten labelled columns and then
    scores every value of every text column. Returns one row per column with its most likely
    category, if any, the probability of each category, and whether the column was labelled.
    """
    tables = {name: read_table(spark, data_dir, name) for name in LABELLED_COLUMNS}
    classifier = train_free_text_classifier(tables)
    suggestions_by_table = {}
    for name, df in tables.items():
        suggestions_df = classifier.classify(df.select(*get_string_columns(df)))
        was_labelled = col("column_name").isin(*LABELLED_COLUMNS[name])
        suggestions_by_table[name] = suggestions_df.withColumn(
            "was_labelled", was_labelled
        )
    return union_with_label("table_name", suggestions_by_table)
