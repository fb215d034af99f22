"""The four core reports, computed from the normalized source tables.

Reports by specialty attribute each encounter to its provider's specialty. Inner joins drop
encounters with no matching provider or specialty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, desc_nulls_first

from wardstar.functions.dates import period_start
from wardstar.functions.numbers import MONEY_TOTAL_TYPE
from wardstar.model.rules import DEFAULT_RULES, BusinessRules, is_index_stay, is_payable
from wardstar.model.spec import Tables
from wardstar.operators.asof import asof_next
from wardstar.operators.cooccurrence import distinct_pairs
from wardstar.operators.joins import broadcast_if_small
from wardstar.reports.common import (
    DIAGNOSIS_LABELS,
    PAIR_LABELS,
    PROCEDURE_LABELS,
    TOP_PAIRS,
    format_volume_report,
    merge_equal_labels,
    readmission_measures,
    top_pairs,
)
from wardstar.sources.extracts import Extracts


def visit_month() -> Column:
    return period_start(col("encounter_date"), "month").alias("month")


def with_specialty_name(encounters: DataFrame, src: Tables) -> DataFrame:
    providers = src["providers"].select("provider_id", "specialty_id")
    specialties = src["specialties"].select("specialty_id", "specialty_name")
    with_provider = encounters.join(broadcast_if_small(providers), "provider_id")
    return with_provider.join(broadcast_if_small(specialties), "specialty_id")


def volume_by_month(src: Tables) -> DataFrame:
    """Count encounters and exact distinct patients by month, specialty name and encounter type."""
    encounters = with_specialty_name(src["encounters"], src)
    return format_volume_report(
        encounters.groupBy(visit_month(), "specialty_name", "encounter_type").agg(
            count("*").alias("total_encounters"),
            count_distinct("patient_id").alias("unique_patients"),
        )
    )


def recorded_code_ids(src: Tables) -> tuple[DataFrame, DataFrame]:
    """Return each encounter's diagnosis and procedure ids, including ids not in the code tables."""
    return (
        src["encounter_diagnoses"].select("encounter_id", "diagnosis_id"),
        src["encounter_procedures"].select("encounter_id", "procedure_id"),
    )


def count_code_pairs(src: Tables) -> DataFrame:
    """Count encounters per diagnosis-procedure pair, merging ids that have identical labels."""
    diagnosis_codes = src["diagnosis_codes"]
    procedure_codes = src["procedure_codes"]
    diagnoses, procedures = recorded_code_ids(src)
    pairs = distinct_pairs(
        merge_equal_labels(
            diagnoses, diagnosis_codes, "diagnosis_id", DIAGNOSIS_LABELS
        ),
        merge_equal_labels(
            procedures, procedure_codes, "procedure_id", PROCEDURE_LABELS
        ),
        by="encounter_id",
        sized_like=(diagnoses, procedures),
    )
    return (
        pairs.groupBy("diagnosis_id", "procedure_id")
        .agg(count("*").alias("encounter_count"))
        .join(broadcast_if_small(diagnosis_codes), "diagnosis_id")
        .join(broadcast_if_small(procedure_codes), "procedure_id")
        .select(*PAIR_LABELS, "encounter_count")
    )


def most_common_pairs(src: Tables, k: int = TOP_PAIRS) -> DataFrame:
    return top_pairs(count_code_pairs(src), k)


def index_stays(
    encounters: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return discharged inpatient stays with an `is_readmit_30d` flag.

    An encounter of any type within the readmission window counts as a readmission.
    """
    stays = asof_next(
        encounters.filter(is_index_stay()),
        encounters,
        by="patient_id",
        row_id="encounter_id",
        after="discharge_date",
        time="encounter_date",
        value=col("encounter_date"),
        name="next_start",
        probes_are_events=True,
    )
    is_readmission = rules.is_return(col("next_start"))
    return stays.withColumn("is_readmit_30d", is_readmission).drop("next_start")


def readmissions_by_specialty(
    src: Tables, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the readmission rate by the specialty of the index stay, highest first."""
    stays = with_specialty_name(index_stays(src["encounters"], rules), src)
    rates = stays.groupBy("specialty_name").agg(*readmission_measures())
    return rates.orderBy(desc("readmission_rate_pct"))


def revenue_by_month(src: Tables) -> DataFrame:
    """Sum payable claims' allowed amounts by encounter month and specialty name, highest first."""
    claims = src["billing"].filter(is_payable())
    per_encounter = claims.groupBy("encounter_id").agg(
        F.sum("allowed_amount").alias("allowed"), count("*").alias("claims")
    )
    return (
        with_specialty_name(src["encounters"].join(per_encounter, "encounter_id"), src)
        .groupBy(visit_month(), "specialty_name")
        .agg(
            F.sum("allowed").cast(MONEY_TOTAL_TYPE).alias("total_allowed"),
            F.sum("claims").alias("claim_count"),
        )
        .orderBy(desc_nulls_first("total_allowed"))
    )


CORE_REPORTS = {
    "monthly_encounters": volume_by_month,
    "top_code_pairs": most_common_pairs,
    "readmission_rate": readmissions_by_specialty,
    "monthly_revenue": revenue_by_month,
}


def monthly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report encounters and distinct patients by month, specialty and encounter type."""
    return volume_by_month(Extracts(spark, source_dir))


def top_code_pairs(
    spark: SparkSession, source_dir: str, k: int = TOP_PAIRS
) -> DataFrame:
    """Report the most common diagnosis-procedure pairs."""
    return most_common_pairs(Extracts(spark, source_dir), k)


def readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 30-day readmission rate by specialty."""
    return readmissions_by_specialty(Extracts(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue and claim counts by encounter month and specialty."""
    return revenue_by_month(Extracts(spark, source_dir))
