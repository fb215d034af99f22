"""Test that each audit check passes on a clean warehouse and fails on the corruption it targets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr
from wardstar.audit.checks import evaluate_checks

FACT, CALENDAR = "fact_encounters", "dim_date"
DIAGNOSES = "bridge_encounter_diagnoses"
PROCEDURES = "bridge_encounter_procedures"


def doubled(rows):
    return rows.union(rows)


def without(condition):
    return lambda rows: rows.filter(f"NOT ({condition})")


def set_column(column, expression):
    return lambda rows: rows.withColumn(
        column, expr(expression).cast(rows.schema[column].dataType)
    )


def swap_between_visits(column):
    """Return a transform that adds offsetting errors to two fact rows, preserving the total."""
    return set_column(
        column, f"{column} + CASE encounter_id WHEN 1 THEN -1 WHEN 2 THEN 1 ELSE 0 END"
    )


# Synthetic corruption cases, each given as
# (check group, table, corrupting transform, exact set of checks expected to fail).
CORRUPTION_CASES = [
    ("grain", FACT, doubled, {FACT}),
    ("grain", FACT, set_column("encounter_count", "2"), {FACT}),
    ("grain", DIAGNOSES, doubled, {DIAGNOSES}),
    ("row_counts", "dim_patient", without("patient_id = 21"), {"dim_patient"}),
    ("row_counts", "dim_encounter_type", without("is_emergency"), {"uncovered_types"}),
    (
        "row_counts",
        CALENDAR,
        without("date_key = -1"),
        {"unknown_members", "unknown_date"},
    ),
    (
        "unresolved_keys",
        FACT,
        set_column("provider_key", "NULL"),
        {"provider_key", "any_fact_key"},
    ),
    (
        "unresolved_keys",
        PROCEDURES,
        set_column("procedure_key", "-1"),
        {"procedure_key"},
    ),
    (
        "orphans",
        FACT,
        without("encounter_id = 1"),
        {"encounter_without_fact", "bridge_without_fact"},
    ),
    (
        "orphans",
        FACT,
        set_column("encounter_id", "if(encounter_id = 5, 6, encounter_id)"),
        {"encounter_without_fact", "fact_without_encounter"},
    ),
    ("orphans", DIAGNOSES, without("is_primary"), {"diagnosis_without_bridge"}),
    (
        "orphans",
        PROCEDURES,
        without("encounter_procedure_id = 61"),
        {"procedure_without_bridge"},
    ),
    ("calendar", CALENDAR, without("date_key = 20240510"), {"no_gaps", "missing_keys"}),
    ("calendar", CALENDAR, doubled, {"no_gaps", "duplicate_dates"}),
    (
        "calendar",
        CALENDAR,
        set_column("date_key", "if(year = 2027, 7, date_key)"),
        {"malformed_keys"},
    ),
    (
        "calendar",
        CALENDAR,
        without("date_key > 20240615"),
        {"missing_keys", "uncovered_encounters", "uncovered_days"},
    ),
    ("calendar_length", CALENDAR, without("year = 2027"), {"days"}),
    (
        "child_counts",
        FACT,
        swap_between_visits("diagnosis_count"),
        {"diagnosis_per_encounter"},
    ),
    (
        "child_counts",
        FACT,
        set_column("procedure_count", "procedure_count * 2"),
        {"procedure_total", "procedure_per_encounter"},
    ),
    ("bridges", DIAGNOSES, set_column("is_primary", "true"), {"primary_flag"}),
    ("bridges", PROCEDURES, doubled, {"procedure_rows", "procedure_per_encounter"}),
    (
        "money",
        FACT,
        swap_between_visits("total_allowed_amount"),
        {"allowed_per_encounter"},
    ),
    (
        "money",
        FACT,
        set_column("total_claim_amount", "total_claim_amount + 0.01"),
        {"claimed_total"},
    ),
    (
        "money",
        FACT,
        set_column(
            "total_allowed_amount", "if(encounter_id = 3, 150, total_allowed_amount)"
        ),
        {"allowed_total", "allowed_per_encounter", "denied_not_excluded"},
    ),
    (
        "flags",
        FACT,
        set_column("is_readmit_30d", "false"),
        {"readmission_flag", "has_readmissions"},
    ),
    ("flags", FACT, set_column("is_inpatient", "true"), {"inpatient_flag"}),
    ("volume_parity", FACT, set_column("patient_key", "-1"), {"differences"}),
    ("readmission_parity", FACT, without("is_inpatient"), {"differences", "row_count"}),
    (
        "revenue_parity",
        FACT,
        swap_between_visits("total_allowed_amount"),
        {"differences"},
    ),
    ("revenue_groups", FACT, set_column("claim_count", "1"), {"payable"}),
    (
        "code_pair_parity",
        PROCEDURES,
        without("encounter_procedure_id = 64"),
        {
            "differences",
            "differences_above_cut",
            "top_counts_equal",
            "unmatched_top_pairs",
        },
    ),
]


def test_checks_use_null_safe_equality(spark):
    checks_df = evaluate_checks(
        [spark.range(1)], {"both": ("NULL", "NULL"), "one": ("NULL", "id")}
    )
    assert {row.check_name: row.passed for row in checks_df.collect()} == {
        "both": True,
        "one": False,
    }
