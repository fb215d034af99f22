"""Reports on diagnosis and procedure codes."""

from __future__ import annotations

import math
from collections import ChainMap
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    size,
    when,
)

from wardstar.functions.dates import period_start
from wardstar.functions.numbers import sum_money
from wardstar.model.spec import Tables
from wardstar.model.star_tables import BRIDGE_DIAGNOSES, DIM_DIAGNOSIS, DIM_SPECIALTY
from wardstar.operators.cooccurrence import frequent_mixed_sets
from wardstar.operators.joins import broadcast_if_small, union_by_name
from wardstar.operators.ranking import top_k_ties
from wardstar.reports.common import TOP_PAIRS
from wardstar.reports.source_reports import count_code_pairs, recorded_code_ids
from wardstar.runtime.scratch import stage
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.star import StarSchema, admit_month
from wardstar.warehouse.view import StarSchemaView

COHORT_CODE = "VQ10.0"


def cohort_by_quarter(star: StarSchema, code: str) -> DataFrame:
    """Aggregate distinct encounters with the given diagnosis code by quarter and specialty."""
    code_keys = (
        star[DIM_DIAGNOSIS.name]
        .filter(col("icd10_code") == code)
        .select("diagnosis_key")
    )
    cohort = (
        star[BRIDGE_DIAGNOSES.name]
        .join(broadcast_if_small(code_keys), "diagnosis_key", "left_semi")
        .groupBy("encounter_sk")
        .agg(bool_or("ever_primary").alias("is_primary"))
    )
    facts = star.facts(
        "encounter_sk",
        "admit_date_key",
        "specialty_key",
        "source_patient_id",
        "total_allowed_amount",
    )
    measures = {
        "encounter_count": count("*"),
        "primary_count": count_if("is_primary"),
        "unique_patients": count_distinct("source_patient_id"),
        "total_allowed": sum_money("total_allowed_amount"),
    }
    totals = (
        facts.join(cohort, "encounter_sk")
        .groupBy(
            period_start(admit_month(), "quarter").alias("quarter_start"),
            "specialty_key",
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    report = star.label(totals, DIM_SPECIALTY, "specialty_id")
    return report.select("quarter_start", "specialty_id", *measures)


def _cohort_sources(src: Tables, code: str) -> Tables:
    """Filter the sources to encounters with `code`, so facts are derived only for the cohort."""
    cohort_codes = broadcast_if_small(
        src["diagnosis_codes"].filter(col("icd10_code") == code)
    )
    diagnoses = stage(
        src["encounter_diagnoses"].join(cohort_codes, "diagnosis_id", "left_semi")
    )
    encounter_ids = diagnoses.select("encounter_id").distinct()
    encounters = stage(
        src["encounters"].join(encounter_ids, "encounter_id", "left_semi")
    )
    claims = src["billing"].join(encounters, "encounter_id", "left_semi")
    filtered = {
        "encounter_diagnoses": diagnoses,
        "encounters": encounters,
        "billing": claims,
    }
    return ChainMap(filtered, src)


def build_code_lists(src: Tables) -> DataFrame:
    """Collect each encounter's diagnosis codes (by sequence) and procedure codes (by date)."""

    def with_code(
        df: DataFrame, code_table: str, id_col: str, code_col: str
    ) -> DataFrame:
        codes = (
            src[code_table]
            .selectExpr(id_col, f"{code_col} AS code")
            .filter("code IS NOT NULL")
        )
        return df.join(broadcast_if_small(codes), id_col)

    encounter_ids = src["encounters"].select("encounter_id")
    diagnoses = src["encounter_diagnoses"].groupBy("encounter_id", "diagnosis_id")
    diagnoses = diagnoses.agg(F.min("diagnosis_sequence").alias("sequence"))
    diagnoses = with_code(
        diagnoses, "diagnosis_codes", "diagnosis_id", "icd10_code"
    ).selectExpr(
        "encounter_id",
        "struct(sequence IS NULL, sequence, diagnosis_id, code) AS diagnosis",
    )
    procedures = with_code(
        src["encounter_procedures"], "procedure_codes", "procedure_id", "cpt_code"
    )
    procedures = procedures.selectExpr(
        "encounter_id",
        "struct(procedure_date IS NULL, procedure_date, encounter_procedure_id, code) AS procedure",
    )
    # Drop orphan rows before aggregating to avoid building lists that would be discarded.
    code_lists = (
        encounter_ids.join(
            union_by_name([diagnoses, procedures]), "encounter_id", "left"
        )
        .groupBy("encounter_id")
        .agg(
            expr("sort_array(collect_list(diagnosis)).code AS diagnosis_list"),
            expr("sort_array(collect_list(procedure)).code AS procedure_list"),
        )
    )
    diagnosis_text = when(size("diagnosis_list") > 0, array_join("diagnosis_list", ","))
    return code_lists.withColumn("diagnosis_text", diagnosis_text)


def summarize_pair_ties(pairs: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Summarize ties at the cutoff and report whether the top `k` pairs are uniquely determined."""
    return top_k_ties(pairs, "encounter_count", k).selectExpr(
        f"{k} AS k",
        "row_count AS pair_count",
        "top_values AS top_counts",
        "cut_value",
        "rows_above AS pairs_above",
        "rows_tied AS pairs_tied",
        f"{k} - rows_above AS slots_left",
        f"rows_above + rows_tied <= {k} AS is_unique",
    )


def common_code_sets(
    src: Tables, min_support: Fraction = Fraction(1, 1000), min_encounters: int = 10
) -> DataFrame:
    """Find frequent itemsets of any size that contain both a diagnosis and a procedure.

    An itemset must meet both `min_encounters` and `min_support`, a fraction of coded encounters.
    """
    itemsets = frequent_mixed_sets(
        *recorded_code_ids(src),
        by="encounter_id",
        min_count=lambda total: max(min_encounters, math.ceil(total * min_support)),
    )
    return itemsets.selectExpr(
        "array_join(CAST(diagnosis_id AS array<string>), ',') AS diagnosis_ids",
        "array_join(CAST(procedure_id AS array<string>), ',') AS procedure_ids",
        "size(diagnosis_id) + size(procedure_id) AS set_size",
        "group_count AS encounter_count",
    )


def diagnosis_cohort(
    spark: SparkSession, source_dir: str, code: str = COHORT_CODE
) -> DataFrame:
    """Report volume and revenue for encounters with the given diagnosis code."""
    src = _cohort_sources(Extracts(spark, source_dir), code)
    return cohort_by_quarter(StarSchemaView(spark, src), code)


def encounter_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each encounter's codes in a single row, for drill-through without join fan-out."""
    return build_code_lists(Extracts(spark, source_dir))


def code_pair_tie_report(
    spark: SparkSession, source_dir: str, k: int = TOP_PAIRS
) -> DataFrame:
    """Report how ties affect which code pairs rank in the top `k`."""
    return summarize_pair_ties(count_code_pairs(Extracts(spark, source_dir)), k)


def frequent_code_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sets of codes that frequently co-occur in an encounter."""
    return common_code_sets(Extracts(spark, source_dir))
