"""All-or-nothing load that publishes only if no rows are rejected."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from wardstar.model.rules import BusinessRules
from wardstar.model.spec import Field, Tables
from wardstar.operators.constraints import find_invalid_rows
from wardstar.operators.joins import broadcast_if_small
from wardstar.runtime.session import run_concurrently
from wardstar.sources.extracts import open_sources
from wardstar.sources.literals import inline_rows
from wardstar.warehouse.build import stage_tables
from wardstar.warehouse.load import Warehouse

GATE_REPORT_FIELDS = (
    Field("constraint_name", "string"),
    Field("offending_rows", "bigint"),
    Field("first_offender_id", "bigint"),
    Field("published", "boolean"),
)


def _summarize_violations(
    df: DataFrame, id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    summaries = (
        struct(
            lit(name).alias("constraint_name"),
            count_if(is_violated).alias("offending_rows"),
            F.min(when(is_violated, col(id_col))).alias("first_offender_id"),
        )
        for name, is_violated in conditions.items()
    )
    return df.agg(array(*summaries).alias("tallies")).select(inline("tallies"))


def check_blocking_constraints(src: Tables, rules: BusinessRules) -> DataFrame:
    """Return a violation summary for each warehouse constraint that source rows can violate."""
    encounters = src["encounters"]
    codes = broadcast_if_small(src["procedure_codes"])
    # Procedures without a matching encounter or procedure code never reach the bridge table.
    procedures = (
        find_invalid_rows(src["encounter_procedures"], rules.procedure_faults())
        .join(codes, "procedure_id", "left_semi")
        .join(encounters, "encounter_id", "left_semi")
    )
    return _summarize_violations(
        encounters, "encounter_id", rules.encounter_faults()
    ).unionByName(
        _summarize_violations(
            procedures, "encounter_procedure_id", rules.procedure_faults()
        )
    )


def run_strict_load(
    warehouse: Warehouse,
    src: Tables,
    *,
    extracted_at: datetime | None = None,
    rules: BusinessRules | None = None,
) -> DataFrame:
    """Stage and validate the load, publish it only if it has no violations, and return a report.

    A rejected load still runs every staging step, so one run finds every problem. To validate
    only the sources, use the much cheaper `check_blocking_constraints`.
    """
    with warehouse.load("strict_load", rules) as load:
        summaries, _ = run_concurrently(
            load.spark,
            [
                check_blocking_constraints(src, load.rules).collect,
                lambda: stage_tables(load, src),
            ],
        )
        load.verify()
        published = not any(summary.offending_rows for summary in summaries)
        if published:
            load.publish(loaded_through=extracted_at or load.stamp)
    report = ({**summary.asDict(), "published": published} for summary in summaries)
    return inline_rows(warehouse.spark, GATE_REPORT_FIELDS, report)


def strict_load_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a strict load of the sources. A rejection is reported in the result, not raised."""
    return run_strict_load(
        Warehouse(spark, warehouse_dir), open_sources(spark, source_dir)
    )
