"""Tests that a persisted warehouse still matches a fresh full load after repeated updates."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.hospitals import at, day, sample_hospital
from tests.support import (
    row_multiset,
    index_by_first_column,
    settings,
    write_extracts,
)
from wardstar.cli import main
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    FACT_ENCOUNTERS,
)
from wardstar.plans.table_loads import load_rejections
from wardstar.warehouse.drill_back import (
    FACT_OUTPUT_COLUMNS,
    bridge_by_source_id,
    facts_by_source_id,
)

MONDAY = at("2026-01-05")
TUESDAY = at("2026-01-06")
LAST_YEAR = at("2025-03-01")


def content(star):
    """Return fact and bridge rows with source IDs, excluding surrogate keys and load timestamps."""
    tables = (
        facts_by_source_id(star).select(*FACT_OUTPUT_COLUMNS),
        bridge_by_source_id(star, BRIDGE_DIAGNOSES, DIM_DIAGNOSIS),
        bridge_by_source_id(star, BRIDGE_PROCEDURES, DIM_PROCEDURE),
    )
    return [
        row_multiset(df.select(sorted(df.columns)).drop("encounter_sk", "bridge_sk"))
        for df in tables
    ]


def collect_facts(star):
    return index_by_first_column(facts_by_source_id(star).select(*FACT_OUTPUT_COLUMNS))


def hospital_with_orphan_visit():
    """Return the sample tables plus an encounter whose patient and provider do not exist yet."""
    tables = sample_hospital()
    tables["encounters"].append(
        (6, 99, 98, "ER", at("2024-07-01"), at("2024-07-02"), 3)
    )
    return tables


def test_corrected_procedure_is_removed_from_rejections(spark, sample, tmp_path):
    location = sample.copy_to(tmp_path).warehouse_dir
    tables = sample_hospital()
    for year, expected_count in [(2099, 1), (2024, 0)]:
        tables["encounter_procedures"][4:] = [(65, 3, 42, day(f"{year}-05-15"))]
        assert (
            load_rejections(spark, write_extracts(tmp_path, tables), location).count()
            == expected_count
        )


def test_audit_passes_after_refresh_and_fails_after_corruption(spark, sample, tmp_path):
    encounter_change = (
        1,
        6,
        22,
        12,
        "ER",
        at("2026-01-02"),
        at("2026-01-03"),
        2,
        MONDAY,
    )
    billing_change = (1, 74, 6, Decimal(90), Decimal(60), None, "Paid", MONDAY)
    feeds = {
        "encounter_changes": [encounter_change],
        "billing_changes": [billing_change],
    }
    source_dir = write_extracts(tmp_path, sample_hospital() | feeds)
    sample_copy = sample.copy_to(tmp_path)
    audit_args = [
        "audit",
        source_dir,
        sample_copy.warehouse_dir,
        str(tmp_path / "reports"),
    ]
    assert main(["refresh", source_dir, sample_copy.warehouse_dir]) == 0
    assert main(audit_args) == 0
    with sample_copy.warehouse.load("damage") as txn:
        facts_df = txn.star[FACT_ENCOUNTERS.name].filter("encounter_id = 6")
        txn.rewrite(
            FACT_ENCOUNTERS, facts_df.withColumn("total_allowed_amount", lit(0))
        )
        txn.publish()
    assert main(audit_args) == 1
