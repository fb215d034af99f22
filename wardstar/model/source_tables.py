"""Source schemas for the hospital's encounter database: ten extracts and six change feeds."""

from __future__ import annotations

from wardstar.model.spec import Field, TableSpec


def _extract_spec(name: str, key: str, *fields: Field) -> TableSpec:
    return TableSpec(name, (Field(key, "bigint", required=True), *fields), key=(key,))


def _change_feed_spec(name: str, table: TableSpec) -> TableSpec:
    """Build the spec for a feed of full-row after-images of `table`. Changes may be redelivered."""
    return _extract_spec(
        name,
        "change_id",
        *table.plain_fields,
        Field("changed_at", "timestamp_ntz", required=True),
    )


SPECIALTIES = _extract_spec(
    "specialties",
    "specialty_id",
    Field("specialty_name", "string", max_length=100),
    Field("specialty_code", "string", max_length=10),
)
DEPARTMENTS = _extract_spec(
    "departments",
    "department_id",
    Field("department_name", "string", max_length=100),
    Field("floor_number", "int"),
    Field("capacity", "int"),
)
PROVIDERS = _extract_spec(
    "providers",
    "provider_id",
    Field("first_name", "string", max_length=100),
    Field("last_name", "string", max_length=100),
    Field("credential", "string", max_length=20),
    Field("specialty_id", "bigint", references=SPECIALTIES),
    Field("department_id", "bigint", references=DEPARTMENTS),
)
DIAGNOSIS_CODES = _extract_spec(
    "diagnosis_codes",
    "diagnosis_id",
    Field("icd10_code", "string", max_length=10),
    Field("icd10_description", "string", max_length=200),
)
PROCEDURE_CODES = _extract_spec(
    "procedure_codes",
    "procedure_id",
    Field("cpt_code", "string", max_length=10),
    Field("cpt_description", "string", max_length=200),
)
PATIENTS = _extract_spec(
    "patients",
    "patient_id",
    Field("first_name", "string", max_length=100),
    Field("last_name", "string", max_length=100),
    Field("date_of_birth", "date"),
    Field("gender", "string", max_length=1),
    Field("mrn", "string", max_length=20, unique=True),
)
ENCOUNTERS = _extract_spec(
    "encounters",
    "encounter_id",
    Field("patient_id", "bigint", references=PATIENTS),
    Field("provider_id", "bigint", references=PROVIDERS),
    Field("encounter_type", "string", max_length=50),
    Field("encounter_date", "timestamp_ntz"),
    Field("discharge_date", "timestamp_ntz"),
    Field("department_id", "bigint", references=DEPARTMENTS),
)
ENCOUNTER_DIAGNOSES = _extract_spec(
    "encounter_diagnoses",
    "encounter_diagnosis_id",
    Field("encounter_id", "bigint", references=ENCOUNTERS),
    Field("diagnosis_id", "bigint", references=DIAGNOSIS_CODES),
    Field("diagnosis_sequence", "int"),
)
ENCOUNTER_PROCEDURES = _extract_spec(
    "encounter_procedures",
    "encounter_procedure_id",
    Field("encounter_id", "bigint", references=ENCOUNTERS),
    Field("procedure_id", "bigint", references=PROCEDURE_CODES),
    Field("procedure_date", "date"),
)
BILLING = _extract_spec(
    "billing",
    "billing_id",
    Field("encounter_id", "bigint", references=ENCOUNTERS),
    Field("claim_amount", "decimal(12,2)"),
    Field("allowed_amount", "decimal(12,2)"),
    Field("claim_date", "date"),
    Field("claim_status", "string", max_length=50),
)

PATIENT_CHANGES = _change_feed_spec("patient_changes", PATIENTS)
ENCOUNTER_CHANGES = _change_feed_spec("encounter_changes", ENCOUNTERS)

EXTRACTS = (
    SPECIALTIES,
    DEPARTMENTS,
    PROVIDERS,
    DIAGNOSIS_CODES,
    PROCEDURE_CODES,
    PATIENTS,
    ENCOUNTERS,
    ENCOUNTER_DIAGNOSES,
    ENCOUNTER_PROCEDURES,
    BILLING,
)
ENCOUNTER_CHILD_SPECS = (ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES, BILLING)
CHANGE_FEED_BY_TABLE = {
    PATIENTS: PATIENT_CHANGES,
    ENCOUNTERS: ENCOUNTER_CHANGES,
    PROVIDERS: _change_feed_spec("provider_changes", PROVIDERS),
    ENCOUNTER_DIAGNOSES: _change_feed_spec(
        "encounter_diagnosis_changes", ENCOUNTER_DIAGNOSES
    ),
    ENCOUNTER_PROCEDURES: _change_feed_spec(
        "encounter_procedure_changes", ENCOUNTER_PROCEDURES
    ),
    BILLING: _change_feed_spec("billing_changes", BILLING),
}
CHANGE_FEEDS = tuple(CHANGE_FEED_BY_TABLE.values())

PATIENT_ATTRIBUTES = tuple(PATIENTS.columns[1:])

# Changes arrive out of order; sorting by these columns restores event order.
CHANGE_ORDER = ("changed_at", "change_id")
