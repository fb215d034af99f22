"""The star schema: eight dimensions, one fact table, two bridge tables and ETL control tables."""

from __future__ import annotations

from wardstar.model.rules import UNKNOWN, UNKNOWN_DATE, UNKNOWN_KEY
from wardstar.model.source_tables import (
    ENCOUNTER_CHANGES,
    ENCOUNTER_PROCEDURES,
    ENCOUNTERS,
    CHANGE_FEED_BY_TABLE,
    PATIENTS,
)
from wardstar.model.spec import Field, TableSpec

LOAD_TIMESTAMP = Field("load_ts", "timestamp_ntz", required=True)


def _dimension_spec(
    entity: str,
    *attributes: Field,
    natural_key: Field | None = None,
    is_large: bool = False,
) -> TableSpec:
    """Build a dimension spec. Placeholders (Unknown or inferred members) have no source row."""
    natural_key = natural_key or Field(
        f"{entity}_id", "bigint", required=True, unknown=UNKNOWN_KEY
    )
    surrogate_key = Field(
        f"{entity}_key", "bigint", required=True, unique=True, unknown=UNKNOWN_KEY
    )
    placeholder_flag = Field(
        "is_placeholder", "boolean", required=True, default=False, unknown=True
    )
    return TableSpec(
        f"dim_{entity}",
        (surrogate_key, natural_key, *attributes, placeholder_flag, LOAD_TIMESTAMP),
        key=(natural_key.name,),
        surrogate=surrogate_key.name,
        cluster_by=natural_key.name if is_large else None,
    )


def _foreign_key(name: str, parent: TableSpec, unknown: object = None) -> Field:
    key_type = next(
        field.type for field in parent.fields if field.name == parent.id_column
    )
    return Field(name, key_type, required=True, references=parent, unknown=unknown)


def _quarantine_spec(name: str, source: TableSpec) -> TableSpec:
    violations_field = Field("broken_rules", "array<string>", required=True)
    return TableSpec(
        name, (*source.plain_fields, violations_field, LOAD_TIMESTAMP), key=source.key
    )


DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int", required=True, unknown=UNKNOWN_KEY),
        Field(
            "calendar_date", "date", required=True, unique=True, unknown=UNKNOWN_DATE
        ),
        Field("year", "int", required=True, unknown=UNKNOWN_DATE.year),
        Field("quarter", "int", required=True, unknown=1),
        Field("month", "int", required=True, unknown=1),
        Field("month_name", "string", required=True, unknown=UNKNOWN),
        Field("year_month", "string", required=True, unknown=UNKNOWN),
        Field("day_of_month", "int", required=True, unknown=1),
        Field("day_of_week", "int", required=True, unknown=1),
        Field("day_name", "string", required=True, unknown=UNKNOWN),
        Field("week_of_year", "int", required=True, unknown=1),
        Field("is_weekend", "boolean", required=True, unknown=False),
    ),
    key=("date_key",),
)
DIM_SPECIALTY = _dimension_spec(
    "specialty",
    Field("specialty_name", "string", unknown=UNKNOWN),
    Field("specialty_code", "string", unknown="UNK"),
)
DIM_DEPARTMENT = _dimension_spec(
    "department",
    Field("department_name", "string", unknown=UNKNOWN),
    Field("floor_number", "int"),
    Field("capacity", "int"),
)
DIM_PATIENT = _dimension_spec(
    "patient",
    Field("first_name", "string"),
    Field("last_name", "string"),
    Field("full_name", "string", unknown="Unknown Patient"),
    Field("date_of_birth", "date"),
    Field("gender", "string"),
    Field("mrn", "string", unknown="UNKNOWN"),
    Field("last_change_id", "bigint"),
    Field("last_changed_at", "timestamp_ntz"),
    is_large=True,
)
# Maps the feed's ordering columns to the patient dimension columns for the last applied change.
PATIENT_CHANGE_ORDER_COLUMNS = {
    "changed_at": "last_changed_at",
    "change_id": "last_change_id",
}
DIM_ENCOUNTER_TYPE = _dimension_spec(
    "encounter_type",
    Field("is_inpatient", "boolean", required=True, unknown=False),
    Field("is_emergency", "boolean", required=True, unknown=False),
    natural_key=Field("type_name", "string", required=True, unknown=UNKNOWN),
)
DIM_DIAGNOSIS = _dimension_spec(
    "diagnosis",
    Field("icd10_code", "string", unknown="UNK"),
    Field("icd10_description", "string", unknown="Unknown Diagnosis"),
)
DIM_PROCEDURE = _dimension_spec(
    "procedure",
    Field("cpt_code", "string", unknown="UNK"),
    Field("cpt_description", "string", unknown="Unknown Procedure"),
)
DIM_PROVIDER = _dimension_spec(
    "provider",
    Field("first_name", "string"),
    Field("last_name", "string"),
    Field("full_name", "string", unknown="Unknown Provider"),
    Field("credential", "string", unknown="UNK"),
    _foreign_key("specialty_key", DIM_SPECIALTY, UNKNOWN_KEY),
    Field("specialty_name", "string", required=True, unknown=UNKNOWN),
    _foreign_key("department_key", DIM_DEPARTMENT, UNKNOWN_KEY),
    Field("department_name", "string", required=True, unknown=UNKNOWN),
)

FACT_ENCOUNTERS = TableSpec(
    "fact_encounters",
    (
        Field("encounter_sk", "bigint", required=True, unique=True),
        Field("encounter_id", "bigint", required=True),
        _foreign_key("admit_date_key", DIM_DATE),
        _foreign_key("discharge_date_key", DIM_DATE),
        _foreign_key("patient_key", DIM_PATIENT),
        _foreign_key("provider_key", DIM_PROVIDER),
        _foreign_key("specialty_key", DIM_SPECIALTY),
        _foreign_key("department_key", DIM_DEPARTMENT),
        _foreign_key("home_department_key", DIM_DEPARTMENT),
        _foreign_key("encounter_type_key", DIM_ENCOUNTER_TYPE),
        Field("encounter_count", "int", required=True, default=1),
        Field("diagnosis_count", "int", required=True),
        Field("procedure_count", "int", required=True),
        Field("filed_claim_count", "int", required=True),
        Field("claim_count", "int", required=True),
        Field("total_claim_amount", "decimal(14,2)", required=True),
        Field("total_allowed_amount", "decimal(14,2)", required=True),
        Field("length_of_stay_hours", "decimal(10,2)"),
        Field("age_at_encounter", "int"),
        Field("age_band", "int", required=True),
        Field("is_inpatient", "boolean", required=True),
        Field("is_readmit_30d", "boolean", required=True),
        Field("days_to_next_encounter", "int"),
        # Stored so late-arriving patients and encounters can update a fact without its source row.
        Field("source_patient_id", "bigint"),
        Field("encounter_date", "timestamp_ntz"),
        Field("discharge_date", "timestamp_ntz"),
        Field("next_encounter_date", "timestamp_ntz"),
        LOAD_TIMESTAMP,
    ),
    key=("encounter_id",),
    surrogate="encounter_sk",
    cluster_by="encounter_id",
)
BRIDGE_DIAGNOSES = TableSpec(
    "bridge_encounter_diagnoses",
    (
        _foreign_key("encounter_sk", FACT_ENCOUNTERS),
        _foreign_key("diagnosis_key", DIM_DIAGNOSIS),
        Field("diagnosis_sequence", "int"),
        Field("is_primary", "boolean", generated="diagnosis_sequence = 1"),
        # Differs from `is_primary` if a duplicate of the diagnosis has a sequence below 1.
        Field("ever_primary", "boolean"),
    ),
    key=("encounter_sk", "diagnosis_key"),
    sort_by=("encounter_sk",),
)
BRIDGE_PROCEDURES = TableSpec(
    "bridge_encounter_procedures",
    (
        Field("bridge_sk", "bigint", required=True, unique=True),
        Field("encounter_procedure_id", "bigint", required=True),
        _foreign_key("encounter_sk", FACT_ENCOUNTERS),
        _foreign_key("procedure_key", DIM_PROCEDURE),
        _foreign_key("procedure_date_key", DIM_DATE),
    ),
    key=("encounter_procedure_id",),
    surrogate="bridge_sk",
    sort_by=("encounter_sk",),
)

REJECTED_ENCOUNTERS = _quarantine_spec("rejected_encounters", ENCOUNTERS)
REJECTED_PROCEDURES = _quarantine_spec("rejected_procedures", ENCOUNTER_PROCEDURES)
REJECTED_ENCOUNTER_CHANGES = _quarantine_spec(
    "rejected_encounter_changes", ENCOUNTER_CHANGES
)

# The latest change per id, by source table. For patients, the dimension itself stores it.
LATEST_CHANGES = {
    table.name: TableSpec(
        f"latest_{feed.name}", feed.fields, key=table.key, sort_by=table.key
    )
    for table, feed in CHANGE_FEED_BY_TABLE.items()
    if table is not PATIENTS
}

# Start and end times of each patient's encounters, including rejected ones. Maintained only once
# changes are merged incrementally, so a patient's encounters can be found without a full scan.
PATIENT_VISITS = TableSpec(
    "patient_visits",
    (
        Field("encounter_id", "bigint", required=True),
        Field("patient_id", "bigint"),
        Field("encounter_date", "timestamp_ntz"),
        Field("discharge_date", "timestamp_ntz"),
    ),
    key=ENCOUNTERS.key,
    cluster_by="patient_id",
)

# One row per published load. `loaded_through` and `batch_id` tell the next run where to resume.
LOAD_LOG = TableSpec(
    "load_log",
    (
        Field("version", "bigint", required=True),
        Field("job", "string", required=True),
        Field("loaded_through", "timestamp_ntz"),
        Field("batch_id", "bigint"),
        LOAD_TIMESTAMP,
    ),
    key=("version",),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_SPECIALTY,
    DIM_DEPARTMENT,
    DIM_PATIENT,
    DIM_ENCOUNTER_TYPE,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIM_PROVIDER,
)
BRIDGES = (BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)
STAR_TABLES = (*DIMENSIONS, FACT_ENCOUNTERS, *BRIDGES)

# The source extract for each table. The date and encounter type dimensions are defined in code.
SOURCE_BY_TABLE = {
    DIM_SPECIALTY.name: "specialties",
    DIM_DEPARTMENT.name: "departments",
    DIM_PATIENT.name: "patients",
    DIM_DIAGNOSIS.name: "diagnosis_codes",
    DIM_PROCEDURE.name: "procedure_codes",
    DIM_PROVIDER.name: "providers",
    FACT_ENCOUNTERS.name: "encounters",
    BRIDGE_DIAGNOSES.name: "encounter_diagnoses",
    BRIDGE_PROCEDURES.name: "encounter_procedures",
}
