"""Access and masking policies for patient records, contact details and tagged columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, lit, sha2, xxhash64
from pyspark.sql.types import DateType, NumericType, StringType

from quayside.governance import masks
from quayside.governance.policy import Policy, hide_rows, show_rows
from quayside.governance.tags import TagMaskingPolicy

ADMINISTRATORS = ("SYSADMIN",)

# Diagnosis codes rare enough to re-identify a patient, grouped by masking method.
HIDDEN_DIAGNOSES = ("G9382", "O312", "O3120", "O3120X1", "7681", "39791")
TRUNCATED_DIAGNOSES = ("S55091D", "S82421H", "S37828D", "J239", "R019")
RECODED_DIAGNOSES = ("Y09", "V3101", "79913", "Y389X1A", "E9688")

# State codes and postal code prefixes of areas with very small populations.
SMALL_STATES = ("AA", "DU", "GV", "MH", "NP", "OT", "TT")
SMALL_POSTAL_AREAS = ("967", "431", "965", "963", "966", "945")

# Place-of-service codes whose address is masked, and state/place pairs whose state is masked too.
SENSITIVE_PLACES = (4, 9, 33, 55, 56)
SENSITIVE_PLACE_BY_STATE = {
    "AA": 4,
    "DU": 9,
    "GV": 33,
    "MH": 55,
    "NP": 56,
    "OT": 9,
    "TT": 4,
}

# Minimum and maximum date shift, in days, for records with a hidden diagnosis.
LEAST_SHIFT, GREATEST_SHIFT = 5, 14

# Columns that may be shared with external consumers.
EXTRACT_COLUMNS = (
    "record_id",
    "diagnosis",
    "address_line",
    "city",
    "state_code",
    "place_code",
    "service_start",
    "service_end",
    "provider_name",
)

PATIENT_VALUES_POLICY = Policy(
    exempt=ADMINISTRATORS,
    masks={
        "diagnosis": masks.for_values(
            (HIDDEN_DIAGNOSES, masks.NULL_MASK),
            (TRUNCATED_DIAGNOSES, masks.prefix(3)),
            (RECODED_DIAGNOSES, masks.constant("00")),
        ),
        "state_code": masks.for_values((SMALL_STATES, masks.NULL_MASK)),
        "zip_code": masks.for_prefixes(SMALL_POSTAL_AREAS, masks.NULL_MASK),
    },
)

PATIENT_REPORTING_POLICY = Policy(
    exempt=ADMINISTRATORS,
    rows=hide_rows("diagnosis = 'F70' OR zip_code = '61727'"),
    masks={"zip_code": masks.prefix(2)},
)

PATIENT_MAINTENANCE_POLICY = Policy(
    exempt=ADMINISTRATORS,
    rows=show_rows("diagnosis IN ('J09', 'O81.0', 'H60', 'E65', 'H03', 'H30')"),
)

CONTACT_DETAILS_POLICY = Policy(
    exempt=("ANALYST_FULL",),
    masks={
        "mobile_phone": masks.constant("##-###-##"),
        "personal_email": masks.prefix(2, "*" * 8),
        "zip_code": masks.prefix(2),
    },
)

SENSITIVITY_TAG = "sensitivity"

RED_TAG_MASKING = TagMaskingPolicy(
    SENSITIVITY_TAG,
    "red",
    {
        StringType: masks.constant("***MASKED***"),
        NumericType: masks.constant(0),
        DateType: masks.constant(date(1990, 1, 1)),
    },
    exempt=ADMINISTRATORS,
)


def register_mask_functions(spark: SparkSession) -> None:
    """Register mask_address, mask_state and mask_service_date as temporary SQL functions."""
    state_place_predicate = " OR ".join(
        f"(state_code = '{state}' AND place_code = {place_code})"
        for state, place_code in SENSITIVE_PLACE_BY_STATE.items()
    )
    definitions = (
        f"""mask_address(address_line STRING, place_code INT) RETURNS STRING
        RETURN if(place_code IN {SENSITIVE_PLACES}, NULL, address_line)""",
        f"""mask_state(state_code STRING, place_code INT) RETURNS STRING
        RETURN if({state_place_predicate}, 'XX', state_code)""",
        f"""mask_service_date(service_date DATE, diagnosis STRING, draw BIGINT) RETURNS DATE
        RETURN if(
            diagnosis IN {HIDDEN_DIAGNOSES},
            service_date + int({LEAST_SHIFT} + pmod(draw, {GREATEST_SHIFT - LEAST_SHIFT + 1})),
            service_date
        )""",
    )
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def build_patient_extract_policy(spark: SparkSession, secret: str) -> Policy:
    """Return the masking policy for extracts shared outside the organisation.

    The date shift is deterministic and the same for both service dates of a record, so durations
    are preserved and comparing extracts reveals nothing. The offset is derived from a hash of
    ``secret``, the record ID and columns that are excluded from the extract.
    """
    if not secret:
        raise ValueError(
            "without a secret, anyone who knows a patient could undo the date shift"
        )
    register_mask_functions(spark)
    shift_key = concat_ws("|", lit(secret), "record_id", "patient_name", "birth_date")
    date_mask = masks.sql_function(
        "mask_service_date", "diagnosis", xxhash64(sha2(shift_key, 256))
    )
    return Policy(
        exempt=ADMINISTRATORS,
        masks={
            "address_line": masks.sql_function("mask_address", "place_code"),
            "state_code": masks.sql_function("mask_state", "place_code"),
            "service_start": date_mask,
            "service_end": date_mask,
        },
    )
