"""Reports on next encounters, overlapping stays, readmission chains and readmission rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardstar.functions.dates import elapsed_days
from wardstar.model.rules import DEFAULT_RULES, INPATIENT, UNKNOWN_KEY, BusinessRules
from wardstar.model.star_tables import BRIDGE_DIAGNOSES, DIM_DIAGNOSIS, DIM_SPECIALTY
from wardstar.operators.asof import asof_next, count_starts_within
from wardstar.operators.chains import resolve_chains
from wardstar.reports.common import readmission_measures
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.star import StarSchema
from wardstar.warehouse.view import StarSchemaView

# Critical z-score for a two-sided test at the 5% significance level.
Z_LIMIT = 1.96


def with_next_visit(
    df: DataFrame, encounters: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add a `next` struct for the patient's first encounter after discharge.

    The struct holds the ID, start time and `extra_cols`. Using `lead` over start time would be
    incorrect, because an encounter during the stay would mask the readmission.
    """
    return asof_next(
        df,
        encounters,
        by="patient_id",
        row_id="encounter_id",
        after="discharge_date",
        time="encounter_date",
        value=struct("encounter_id", "encounter_date", *extra_cols),
        name="next",
    )


def days_to_next_visit() -> Column:
    return elapsed_days(col("discharge_date"), col("next.encounter_date"))


def next_visits(encounters: DataFrame) -> DataFrame:
    """Join each encounter to the patient's first encounter after discharge, with no time limit."""
    return with_next_visit(encounters, encounters, "encounter_type").select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        col("next.encounter_id").alias("next_encounter_id"),
        col("next.encounter_date").alias("next_encounter_date"),
        col("next.encounter_type").alias("next_encounter_type"),
        days_to_next_visit().alias("days_to_next_encounter"),
    )


def _inpatient_stays(encounters: DataFrame) -> DataFrame:
    stays = encounters.filter(
        (col("encounter_type") == INPATIENT) & isnotnull("patient_id")
    )
    return stays.select(
        "encounter_id", "patient_id", "encounter_date", "discharge_date"
    )


def overlapped_stays(encounters: DataFrame) -> DataFrame:
    """Find inpatient stays where the patient starts another encounter mid-stay or at discharge."""
    stays = count_starts_within(
        _inpatient_stays(encounters).filter("discharge_date > encounter_date"),
        encounters,
        by="patient_id",
        row_id="encounter_id",
        start="encounter_date",
        end="discharge_date",
    )
    return stays.filter("first_start IS NOT NULL").selectExpr(
        "encounter_id",
        "patient_id",
        "starts_inside AS visits_during",
        "starts_at_end AS visits_at_discharge",
        "first_start AS first_visit_date",
    )


def stay_chains(
    encounters: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each inpatient stay to the last stay in its chain of inpatient readmissions."""
    stays = _inpatient_stays(encounters).filter("discharge_date >= encounter_date")
    next_stay_id = when(
        rules.is_return(col("next.encounter_date")), col("next.encounter_id")
    )
    linked = with_next_visit(stays, stays).select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        next_stay_id.alias("next_stay_id"),
    )
    chains = resolve_chains(
        linked, row_id="encounter_id", link="next_stay_id", carry="discharge_date"
    )
    return chains.selectExpr(
        "encounter_id",
        "patient_id",
        "next_stay_id",
        "last_id AS last_stay_id",
        "int(links_to_end) AS links_to_end",
        "last_value AS chain_end_date",
    )


def rates_by_primary_diagnosis(star: StarSchema) -> DataFrame:
    """Compute readmission rates by primary diagnosis, grouping stays without one as Unknown."""
    primary_diagnoses = star[BRIDGE_DIAGNOSES.name].filter("is_primary")
    rates = (
        star.index_stays("encounter_sk")
        .join(primary_diagnoses, "encounter_sk", "left")
        .groupBy(coalesce("diagnosis_key", lit(UNKNOWN_KEY)).alias("diagnosis_key"))
        .agg(*readmission_measures())
    )
    star_with_unknown = star.with_plain_unknown(DIM_DIAGNOSIS)
    return star_with_unknown.label(
        rates, DIM_DIAGNOSIS, "diagnosis_id", "icd10_code"
    ).select(
        "diagnosis_id",
        "icd10_code",
        "index_stays",
        "readmissions",
        "readmission_rate_pct",
    )


def verdict(z_score: Column) -> Column:
    """Classify a z-score as 'above' or 'below' if statistically significant, otherwise 'noise'."""
    return (
        when(z_score > Z_LIMIT, "above")
        .when(z_score < -Z_LIMIT, "below")
        .otherwise("noise")
    )


def rates_against_chance(star: StarSchema) -> DataFrame:
    """Compute the z-score of each specialty's readmissions against the hospital-wide rate."""
    rates = (
        star.index_stays("specialty_key")
        .groupBy("specialty_key")
        .agg(*readmission_measures())
    )
    # An unpartitioned window is safe here because there is only one row per specialty.
    window = Window.partitionBy()
    overall = F.sum("readmissions").over(window) / F.sum("index_stays").over(window)
    expected = col("index_stays") * col("overall")
    std_error = sqrt(expected * (1 - col("overall")))
    z_score = try_divide(col("readmissions") - expected, std_error)
    return star.label(
        rates.withColumn("overall", overall), DIM_SPECIALTY, "specialty_id"
    ).select(
        "specialty_id",
        "index_stays",
        "readmissions",
        expected.alias("expected_readmissions"),
        z_score.alias("z_score"),
        verdict(z_score).alias("verdict"),
    )


def next_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each encounter to the patient's next encounter."""
    return next_visits(Extracts(spark, source_dir)["encounters"])


def overlapping_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """List inpatient stays overlapped by another encounter for the same patient."""
    return overlapped_stays(Extracts(spark, source_dir)["encounters"])


def readmission_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report where each inpatient stay's chain of readmissions ends."""
    return stay_chains(Extracts(spark, source_dir)["encounters"])


def readmission_by_primary_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 30-day readmission rate by primary diagnosis."""
    return rates_by_primary_diagnosis(StarSchemaView.of_extracts(spark, source_dir))


def readmission_rate_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which specialties' readmission rates differ significantly from the hospital rate."""
    return rates_against_chance(StarSchemaView.of_extracts(spark, source_dir))
