"""Plausibility checks for source rows that pass all constraints and load, but distort reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, lower, nullif, struct, trim

from wardstar.audit.checks import AMOUNT_TYPE
from wardstar.model.spec import Tables
from wardstar.operators.constraints import find_invalid_rows
from wardstar.operators.joins import look_up, union_by_name
from wardstar.runtime.scratch import stage
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.star import StarSchema
from wardstar.warehouse.view import StarSchemaView

# SQL predicates that flag anomalies, evaluated on a row joined to its parent encounter or patient.
ENCOUNTER_ANOMALY_RULES = {
    "discharge_before_start": "discharge_date < encounter_date",
    "visit_before_birth": "encounter_date < date_of_birth",
}
PROCEDURE_ANOMALY_RULES = {
    "procedure_before_visit": "procedure_date < date(encounter_date)"
}
CLAIM_ANOMALY_RULES = {
    "claim_before_visit": "claim_date < date(encounter_date)",
    "negative_amount": "claim_amount < 0 OR allowed_amount < 0",
    "allowed_above_billed": "allowed_amount > claim_amount AND claim_amount >= 0",
}


def implausible_rows(src: Tables) -> DataFrame:
    """Return one row per anomaly found in each encounter, procedure or claim."""

    def find_anomalies(
        table: str, df: DataFrame, id_col: str, rules: Mapping[str, str]
    ) -> DataFrame:
        anomalies = find_invalid_rows(
            df, {name: expr(rule) for name, rule in rules.items()}
        )
        return anomalies.selectExpr(
            f"'{table}' AS table_name",
            f"{id_col} AS row_id",
            "explode(broken_rules) AS finding",
        )

    def with_encounter_date(table: str) -> DataFrame:
        return look_up(
            src[table], src["encounters"], "encounter_id", {"encounter_date": None}
        )

    encounters = look_up(
        src["encounters"], src["patients"], "patient_id", {"date_of_birth": None}
    )
    procedures = with_encounter_date("encounter_procedures")
    return union_by_name(
        [
            find_anomalies(
                "encounters", encounters, "encounter_id", ENCOUNTER_ANOMALY_RULES
            ),
            find_anomalies(
                "encounter_procedures",
                procedures,
                "encounter_procedure_id",
                PROCEDURE_ANOMALY_RULES,
            ),
            find_anomalies(
                "billing",
                with_encounter_date("billing"),
                "billing_id",
                CLAIM_ANOMALY_RULES,
            ),
        ]
    )


def _normalize_name(name: str) -> Column:
    return nullif(lower(trim(name)), lit("")).alias(name)


def find_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Find patients with the same first name, last name and birth date, ignoring case and padding.

    Each record references the lowest ID in its group rather than every other member. A person with
    two IDs counts as two patients, and a readmission under the other ID goes undetected.
    """
    match_cols = ["first_name", "last_name", "date_of_birth"]
    normalized = patients.select(
        "patient_id", *map(_normalize_name, match_cols[:2]), match_cols[2]
    ).dropna()
    groups = normalized.groupBy(*match_cols).agg(
        F.min("patient_id").alias("first_patient_id"), count("*").alias("records")
    )
    return normalized.join(stage(groups.filter("records > 1")), match_cols).drop(
        *match_cols
    )


def estimate_fan_out(star: StarSchema) -> DataFrame:
    """Compute the row count and revenue of each encounter-to-code join without running it.

    Summing after such a join counts each amount once per joined row; `revenue_factor` is the ratio
    of the inflated total to the true total.
    """
    row_multipliers = {
        "encounters": "1",
        "with_diagnoses": "diagnosis_count",
        "with_procedures": "procedure_count",
        "with_both": "bigint(diagnosis_count) * procedure_count",
    }
    totals = (
        struct(
            lit(join_path).alias("join_path"),
            expr(f"coalesce(sum({multiplier}), 0) AS joined_rows"),
            expr(f"coalesce(sum(total_allowed_amount * ({multiplier})), 0)")
            .cast(AMOUNT_TYPE)
            .alias("summed_allowed"),
        )
        for join_path, multiplier in row_multipliers.items()
    )
    return (
        star.facts("diagnosis_count", "procedure_count", "total_allowed_amount")
        .agg(array(*totals).alias("paths"))
        .selectExpr("inline(paths)", "paths[0] AS truth")
        .selectExpr(
            "* EXCEPT (truth)",
            "try_divide(joined_rows, truth.joined_rows) AS row_factor",
            "try_divide(double(summed_allowed), truth.summed_allowed) AS revenue_factor",
        )
    )


def implausible_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source rows with implausible dates or amounts."""
    return implausible_rows(Extracts(spark, source_dir))


def duplicate_patient_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the patient records that probably belong to the same person."""
    return find_duplicate_patients(Extracts(spark, source_dir)["patients"])


def join_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much a naive join to diagnoses or procedures would inflate counts and revenue."""
    return estimate_fan_out(StarSchemaView.of_extracts(spark, source_dir))
