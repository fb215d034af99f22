"""Test skew handling when a third of all rows share one patient, visit or medical record number."""

from __future__ import annotations

import re

import pytest

from tests.support import SPECS, settings
from tests.test_query_plans import NO_BROADCAST, explain_plan
from wardstar.audit.plausibility import implausible_rows, find_duplicate_patients
from wardstar.functions.dates import days
from wardstar.model.star_tables import BRIDGE_PROCEDURES, DIM_PROCEDURE, FACT_ENCOUNTERS
from wardstar.operators import joins
from wardstar.predict.revenue import claims_with_visits
from wardstar.refresh.screening import resolve_mrn_owners, with_broken_rules
from wardstar.runtime.scratch import stage
from wardstar.streaming.alerts import find_visits_near_spans
from wardstar.warehouse.drill_back import bridge_by_source_id
from wardstar.warehouse.star import StarSchema

ROW_COUNT = 90_000
HOT_KEY_EXPR = "if(id % 3 = 0, 0, id)"
EXPRESSIONS_BY_TYPE = {
    "bigint": HOT_KEY_EXPR,
    "int": "1",
    "string": f"string({HOT_KEY_EXPR})",
    "date": "date_add(DATE'2020-01-01', int(pmod(xxhash64(id), 3000)))",
    "timestamp_ntz": "timestampadd(SECOND, pmod(hash(id), 9999999), TIMESTAMP_NTZ'2024-01-01')",
    "decimal(12,2)": "cast(id AS decimal(12,2))",
}
EXPRESSIONS_BY_COLUMN = {
    "claim_status": "'Paid'",
    "provider_id": "id",
    "date_of_birth": "DATE'1980-01-01'",
}
SKEW_JOIN_SETTINGS = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
}


@pytest.fixture(scope="module")
def src(spark):
    """Build tables with a unique first column and one hot key in the other id and string columns."""

    def build_skewed_table(name):
        (key, _), *fields = (
            column.split() for column in SPECS[name].schema.split(", ")
        )
        exprs = (
            f"{EXPRESSIONS_BY_COLUMN.get(column, EXPRESSIONS_BY_TYPE[sql_type])} AS {column}"
            for column, sql_type in fields
        )
        return stage(
            spark.range(ROW_COUNT, numPartitions=8).selectExpr(f"id AS {key}", *exprs)
        )

    names = "patients providers encounters encounter_procedures billing patient_changes"
    return {name: build_skewed_table(name) for name in names.split()}


def screened_edits(src):
    mrn_owners_df = stage(resolve_mrn_owners(src["patients"], src["patient_changes"]))
    return with_broken_rules(src["patient_changes"], mrn_owners_df)


def visits_to_watch(src):
    spans_df = src["encounters"].selectExpr(
        "encounter_id AS patient_id",
        "encounter_date AS earliest",
        "discharge_date AS latest",
    )
    return find_visits_near_spans(src["encounters"], stage(spans_df), days(30))


def procedures_drilled_back(src):
    bridge_exprs = (
        "encounter_id AS encounter_sk",
        "encounter_procedure_id AS procedure_key",
    )
    ids_df = src["patients"].select("patient_id", "patient_id")
    tables = {
        BRIDGE_PROCEDURES.name: src["encounter_procedures"].selectExpr(*bridge_exprs),
        FACT_ENCOUNTERS.name: ids_df.toDF("encounter_sk", "encounter_id"),
        DIM_PROCEDURE.name: ids_df.toDF("procedure_key", "procedure_id"),
    }
    return bridge_by_source_id(StarSchema(tables), BRIDGE_PROCEDURES, DIM_PROCEDURE)


def duplicate_patients(src):
    return find_duplicate_patients(src["patients"])


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (implausible_rows, 3),
        (claims_with_visits, 2),  # The hot visit key also skews the provider join.
        (screened_edits, 1),
        (visits_to_watch, 1),
        (procedures_drilled_back, 1),
        (duplicate_patients, 1),
    ],
)
def test_every_hot_key_join_splits_skewed_partitions(
    spark, src, monkeypatch, job, hot_joins
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, SKEW_JOIN_SETTINGS):
        result_df = job(src)
        assert result_df.toArrow().num_rows >= ROW_COUNT // 3
    assert (
        len(re.findall(r"\(\d+\) \w+Join\(skew=true\)", explain_plan(result_df)))
        == hot_joins
    )
