"""Resolve the surrogate keys in warehouse tables back to source system ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardstar.model.rules import UNKNOWN_KEY
from wardstar.model.spec import TableSpec
from wardstar.model.star_tables import (
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    FACT_ENCOUNTERS,
)
from wardstar.warehouse.star import StarSchema

FACT_OUTPUT_COLUMNS = (
    "encounter_id",
    "encounter_sk",
    "admit_date_key",
    "discharge_date_key",
    "patient_id",
    "provider_id",
    "specialty_id",
    "department_id",
    "encounter_type",
    "encounter_count",
    "diagnosis_count",
    "procedure_count",
    "claim_count",
    "total_claim_amount",
    "total_allowed_amount",
    "length_of_stay_hours",
    "age_at_encounter",
    "is_inpatient",
    "is_readmit_30d",
    "days_to_next_encounter",
)


def facts_by_source_id(star: StarSchema) -> DataFrame:
    """Return the fact table with each dimension key resolved to its source id."""
    # The fact already stores the patient's source id, which avoids joining the only large dimension.
    patient_id = expr(
        f"if(patient_key = {UNKNOWN_KEY}, {UNKNOWN_KEY}, source_patient_id)"
    )
    facts = star[FACT_ENCOUNTERS.name].withColumn("patient_id", patient_id)
    for dimension in (DIM_PROVIDER, DIM_SPECIALTY, DIM_DEPARTMENT):
        facts = star.label(facts, dimension, *dimension.key)
    return star.label(facts, DIM_ENCOUNTER_TYPE, "type_name AS encounter_type")


def bridge_by_source_id(
    star: StarSchema, bridge: TableSpec, code_dim: TableSpec
) -> DataFrame:
    """Return a bridge table with its fact and code keys resolved to source ids."""
    links = star[bridge.name].join(
        star.facts("encounter_sk", "encounter_id"), "encounter_sk"
    )
    return star.label(links, code_dim, *code_dim.key)
