"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support import assert_matches_sql, settings
from wardstar.model.star_tables import FACT_ENCOUNTERS
from wardstar.operators import joins
from wardstar.operators.constraints import count_violations
from wardstar.operators.timeline import MIN_SLICE_ROWS_SETTING
from wardstar.plain_sql import plain_sql
from wardstar.plans.table_loads import load_fact_encounters
from wardstar.reports import readmissions, source_reports
from wardstar.runtime.scratch import stage
from wardstar.warehouse import bridges
from wardstar.warehouse.facts import with_patient
from wardstar.warehouse.star import StarSchema

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def tables_read(df) -> set[str]:
    return {re.search(r"/(\w+)\.parquet", file)[1] for file in df.inputFiles()}


def test_scan_uses_predicate_pushdown_and_column_pruning(shared):
    plan = explain_plan(source_reports.revenue_by_month(shared.src))
    assert "Not(EqualTo(claim_status,Denied))" in plan
    assert "claim_amount" not in plan and "discharge_date" not in plan


def test_next_visits_uses_one_shuffle_and_one_sort(shared):
    plan = explain_plan(readmissions.next_visits(shared.src["encounters"]))
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", plan) == ["Exchange", "Sort"]


def test_fact_validation_uses_one_scan_plus_one_per_unique_key(shared):
    star = shared.warehouse.star()
    plan = explain_plan(
        count_violations(star[FACT_ENCOUNTERS.name], FACT_ENCOUNTERS, star)
    )
    assert len(re.findall(r"Location: .*/fact_encounters-", plan)) == 3
    assert "NestedLoopJoin" not in plan


# Joins to a large lookup table, with a third of the input rows on one patient and one encounter.
SKEWED_JOINS = {
    "look_up": lambda df, lookup_df: joins.look_up(
        df, lookup_df, "patient_id", {"patient_key": -1}
    ),
    "patients": lambda df, lookup_df: with_patient(df.drop("patient_id"), lookup_df),
    "bridge": lambda df, lookup_df: bridges._with_fact_key(
        df, StarSchema({FACT_ENCOUNTERS.name: lookup_df})
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_large_lookup_join_splits_skewed_partition(spark, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    foreign_keys = ("patient_id", "source_patient_id", "encounter_id")
    skewed_key_exprs = dict.fromkeys(foreign_keys, "if(id % 3 = 0, 0, id)")
    lookup_key_exprs = dict.fromkeys(
        ("patient_id", "patient_key", "encounter_id", "encounter_sk"), "id"
    )
    skewed_df, lookup_df = (
        stage(
            spark.range(90_000, numPartitions=8).selectExpr(
                *(f"{expr} {alias}" for alias, expr in exprs.items())
            )
        )
        for exprs in (
            skewed_key_exprs
            | {"encounter_date": "TIMESTAMP_NTZ'2024-01-01'", "noise": "xxhash64(id)"},
            lookup_key_exprs | {"date_of_birth": "DATE'1980-01-01'"},
        )
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = SKEWED_JOINS[name](skewed_df, lookup_df)
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain_plan(joined_df)


def test_fact_matches_reference_sql_on_large_data_code_paths(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST | {MIN_SLICE_ROWS_SETTING: 10}):
        facts_df = load_fact_encounters(spark, awkward.source_dir)
    reference_sql = plain_sql("wardstar.plans", "load_fact_encounters")
    assert_matches_sql(facts_df, awkward.source_dir, reference_sql)
