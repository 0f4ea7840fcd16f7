"""Role-based masking and row-level security for patient records and contact details."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from quayside.frames import read_table, union_with_label
from quayside.governance import rules
from quayside.tables.workspace import Workspace


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records")


def patient_value_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask rare diagnoses and small geographic areas for analysts, but not for administrators.

    These values can re-identify a patient even without a name. Returns each role's view of every
    record; the stored data is unchanged.
    """
    role_views_df = rules.PATIENT_VALUES_POLICY.views(
        _read_patients(spark, data_dir), ["ANALYST", "SYSADMIN"]
    )
    return role_views_df.select(
        "role_name", "record_id", "diagnosis", "state_code", "zip_code"
    )


PATIENT_VALUE_MASKING_SQL = f"""
    SELECT 'SYSADMIN' AS role_name, record_id, diagnosis, state_code, zip_code FROM patient_records
    UNION ALL
    SELECT
        'ANALYST',
        record_id,
        CASE
            WHEN diagnosis IN {rules.HIDDEN_DIAGNOSES} THEN NULL
            WHEN diagnosis IN {rules.TRUNCATED_DIAGNOSES} THEN left(diagnosis, 3)
            WHEN diagnosis IN {rules.RECODED_DIAGNOSES} THEN '00'
            ELSE diagnosis
        END,
        if(state_code IN {rules.SMALL_STATES}, NULL, state_code),
        if(left(zip_code, 3) IN {rules.SMALL_POSTAL_AREAS}, NULL, zip_code)
    FROM patient_records
"""


def patient_secure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish approved patient columns for a contractor, masking locations and shifting dates.

    The extract is written separately, so its files contain no other columns or unmasked values.
    Dates of rare diagnoses are shifted forward by 5 to 14 days. Set ``spark.quayside.extract.secret``
    to reproduce the same shifts across extracts; otherwise a one-time secret is generated.
    """
    secret = (
        spark.conf.get("spark.quayside.extract.secret", None) or secrets.token_hex()
    )
    policy = rules.build_patient_extract_policy(spark, secret)
    masked_df = policy.view(_read_patients(spark, data_dir), "CONTRACTOR")
    return Workspace(spark).store(
        "patient_extract", masked_df.select(*rules.EXTRACT_COLUMNS)
    )


def contact_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details unmasked for an authorized role and masked for a guest.

    Values are fully or partially masked, so the guest sees every row and enough of each address
    for testing, but cannot contact anyone.
    """
    profiles_df = read_table(spark, data_dir, "person_profiles")
    role_views_df = rules.CONTACT_DETAILS_POLICY.views(
        profiles_df, ["ANALYST_FULL", "GUEST"]
    )
    return role_views_df.select(
        "role_name", "person_id", "mobile_phone", "personal_email", "zip_code"
    )


CONTACT_MASKING_SQL = """
    SELECT 'ANALYST_FULL' AS role_name, person_id, mobile_phone, personal_email, zip_code
    FROM person_profiles
    UNION ALL
    SELECT 'GUEST', person_id, '##-###-##', left(personal_email, 2) || '********', left(zip_code, 2)
    FROM person_profiles
"""


def _count_records_by_postal_code(patients_df: DataFrame) -> DataFrame:
    return patients_df.groupBy("zip_code").agg(
        count("*").alias("record_count"),
        count_distinct("provider_name").alias("provider_count"),
    )


def patient_row_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same postal code report as two roles, one with a row filter and a column mask.

    The policy is transparent to the report. For the analyst, filtered rows are excluded from all
    aggregates and results are grouped by the masked codes.
    """
    patients_df = _read_patients(spark, data_dir)
    reports_by_role = {
        role: _count_records_by_postal_code(
            rules.PATIENT_REPORTING_POLICY.view(patients_df, role)
        )
        for role in ("ANALYST", "SYSADMIN")
    }
    return union_with_label("role_name", reports_by_role)


PATIENT_ROW_POLICY_SQL = """
    SELECT
        role_name,
        zip_code,
        count(*) AS record_count,
        count(DISTINCT provider_name) AS provider_count
    FROM (
        SELECT 'SYSADMIN' AS role_name, zip_code, provider_name FROM patient_records
        UNION ALL
        SELECT 'ANALYST', left(zip_code, 2), provider_name FROM patient_records
        WHERE diagnosis IS DISTINCT FROM 'F70' AND zip_code IS DISTINCT FROM '61727'
    )
    GROUP BY ALL
"""


def policy_aware_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DELETE and UPDATE as a restricted role, leaving rows hidden by the policy unchanged.

    Two of the three statements target a diagnosis that the role cannot see. Returns the
    administrator's view of the full table after the changes.
    """
    table = Workspace(spark).keyed_table("patient_records", "record_id", unique=True)
    table.replace(_read_patients(spark, data_dir))
    policy = rules.PATIENT_MAINTENANCE_POLICY
    role = "ETL_DEV"
    diagnosis = col("diagnosis")
    policy.delete(table, role, diagnosis.isin("F70", "H60"))
    policy.update(table, role, diagnosis == "F70", {"diagnosis": lit("F700")})
    policy.update(table, role, col("zip_code") == "39425", {"city": lit("Relocated")})
    return table.read().select("record_id", "diagnosis", "zip_code", "city")


POLICY_AWARE_CHANGES_SQL = """
    SELECT
        record_id,
        diagnosis,
        zip_code,
        if(
            zip_code = '39425' AND diagnosis IN ('J09', 'O81.0', 'E65', 'H03', 'H30'),
            'Relocated',
            city
        ) AS city
    FROM patient_records
    WHERE diagnosis IS DISTINCT FROM 'H60'
"""
