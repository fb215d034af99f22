"""Load a subset of the warehouse tables and return the loaded rows, keyed by source id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.spec import TableSpec
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_DEPARTMENT,
    DIM_DIAGNOSIS,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROCEDURE,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    FACT_ENCOUNTERS,
    REJECTED_ENCOUNTERS,
    REJECTED_PROCEDURES,
)
from wardstar.operators.joins import union_by_name
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.build import run_full_load
from wardstar.warehouse.drill_back import (
    FACT_OUTPUT_COLUMNS,
    bridge_by_source_id,
    facts_by_source_id,
)
from wardstar.warehouse.load import Warehouse
from wardstar.warehouse.star import StarSchema

# The short code and the display label of each dimension's members.
MEMBER_LABELS = (
    (DIM_SPECIALTY, "specialty_code", "specialty_name"),
    (DIM_DEPARTMENT, "NULL", "department_name"),
    (DIM_PATIENT, "mrn", "full_name"),
    (DIM_ENCOUNTER_TYPE, "NULL", "type_name"),
    (DIM_DIAGNOSIS, "icd10_code", "icd10_description"),
    (DIM_PROCEDURE, "cpt_code", "cpt_description"),
    (DIM_PROVIDER, "credential", "full_name"),
)


def _load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *tables: TableSpec
) -> StarSchema:
    return run_full_load(
        Warehouse(spark, warehouse_dir), Extracts(spark, source_dir), tables
    )


def load_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seven non-date dimensions and return all their members."""
    star = _load(
        spark, source_dir, warehouse_dir, *(spec for spec, _, _ in MEMBER_LABELS)
    )
    return union_by_name(
        star[spec.name].selectExpr(
            f"'{spec.name.removeprefix('dim_')}' AS dimension",
            f"string({spec.key[0]}) AS natural_key",
            f"{spec.surrogate} AS member_key",
            f"string({code}) AS code",
            f"{label} AS label",
        )
        for spec, code, label in MEMBER_LABELS
    )


def load_dim_provider(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the provider dimension and return each provider with specialty and home department."""
    star = _load(spark, source_dir, warehouse_dir, DIM_PROVIDER)
    providers = star.label(star[DIM_PROVIDER.name], DIM_SPECIALTY, "specialty_id")
    return star.label(providers, DIM_DEPARTMENT, "department_id").select(
        "provider_id",
        "provider_key",
        "full_name",
        "credential",
        "specialty_id",
        "specialty_name",
        "department_id",
        "department_name",
    )


def load_fact_encounters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the encounter fact table and its dimensions, and return the fact rows."""
    star = _load(spark, source_dir, warehouse_dir, FACT_ENCOUNTERS)
    return facts_by_source_id(star).select(*FACT_OUTPUT_COLUMNS)


def load_bridge_diagnoses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the diagnosis bridge table after its dependencies, and return its rows."""
    star = _load(spark, source_dir, warehouse_dir, BRIDGE_DIAGNOSES)
    return bridge_by_source_id(star, BRIDGE_DIAGNOSES, DIM_DIAGNOSIS).select(
        "encounter_id", "diagnosis_id", "diagnosis_sequence", "is_primary"
    )


def load_bridge_procedures(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the procedure bridge table after its dependencies, and return its rows."""
    star = _load(spark, source_dir, warehouse_dir, BRIDGE_PROCEDURES)
    return bridge_by_source_id(star, BRIDGE_PROCEDURES, DIM_PROCEDURE).select(
        "encounter_procedure_id",
        "bridge_sk",
        "encounter_id",
        "procedure_id",
        "procedure_date_key",
    )


def rejected_rows(star: StarSchema) -> DataFrame:
    """Return one row per rejected source row and violated rule."""
    return union_by_name(
        star[spec.name].selectExpr(
            f"'{source}' AS table_name",
            f"{spec.key[0]} AS row_id",
            "explode(broken_rules) AS rule_name",
        )
        for source, spec in (
            ("encounters", REJECTED_ENCOUNTERS),
            ("encounter_procedures", REJECTED_PROCEDURES),
        )
    )


def load_rejections(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the fact and procedure bridge tables, and return the rejected source rows."""
    return rejected_rows(_load(spark, source_dir, warehouse_dir, BRIDGE_PROCEDURES))
