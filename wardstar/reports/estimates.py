"""Approximate reports that use fixed-size sketches where exact results need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from wardstar.functions.dates import month_from_date_key
from wardstar.model.rules import UNKNOWN
from wardstar.model.spec import Tables
from wardstar.model.star_tables import DIM_ENCOUNTER_TYPE, DIM_SPECIALTY
from wardstar.operators.cooccurrence import distinct_pairs, heavy_hitters
from wardstar.reports.source_reports import recorded_code_ids
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import TableStore
from wardstar.warehouse.star import StarSchema
from wardstar.warehouse.view import StarSchemaView

PATIENT_SKETCHES = "monthly_patient_sketches"
# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
STAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def patient_sketches(star: StarSchema) -> DataFrame:
    """Build a HyperLogLog sketch of patients per specialty and month (null month if undated)."""
    facts = star.facts("specialty_key", "admit_date_key", "source_patient_id")
    sketches = facts.groupBy(
        "specialty_key", month_from_date_key("admit_date_key").alias("month")
    ).agg(
        count("*").alias("encounter_count"),
        hll_sketch_agg("source_patient_id", SKETCH_PRECISION).alias("patients"),
    )
    return star.label(sketches, DIM_SPECIALTY, "specialty_id")


def patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty by month, by year and overall.

    Distinct counts are not additive, so the rollup merges the sketches instead.
    """
    periods = sketches.selectExpr(
        "specialty_id",
        "encounter_count",
        "patients",
        f"""stack(3, 'month', coalesce(date_format(month, 'yyyy-MM'), '{UNKNOWN}'),
                     'year', coalesce(date_format(month, 'yyyy'), '{UNKNOWN}'),
                     'total', 'all') AS (period_level, period)""",
    )
    return periods.groupBy("specialty_id", "period_level", "period").agg(
        F.sum("encounter_count").alias("encounter_count"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def stay_percentiles(star: StarSchema) -> DataFrame:
    """Estimate median and tail percentiles of length of stay by specialty and encounter type."""
    facts = star.facts("specialty_key", "encounter_type_key", "length_of_stay_hours")
    quantiles = percentile_approx(
        "length_of_stay_hours", list(STAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    stay_stats = (
        facts.groupBy("specialty_key", "encounter_type_key")
        .agg(
            count("length_of_stay_hours").alias("stay_count"),
            quantiles.alias("quantiles"),
        )
        .filter("stay_count > 0")
    )
    stay_stats = star.label(stay_stats, DIM_SPECIALTY, "specialty_id")
    return star.label(
        stay_stats, DIM_ENCOUNTER_TYPE, "type_name AS encounter_type"
    ).selectExpr(
        "specialty_id",
        "encounter_type",
        "stay_count",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(STAY_QUANTILES)),
    )


def frequent_pairs(src: Tables, min_support: float = 0.001) -> DataFrame:
    """Find code pairs that make up at least a `min_support` fraction of all pair occurrences."""
    pairs = distinct_pairs(*recorded_code_ids(src), by="encounter_id")
    pair_keys = pairs.selectExpr("concat_ws(' ', diagnosis_id, procedure_id) AS pair")
    return heavy_hitters(pair_keys, "pair", min_support).selectExpr(
        "bigint(split_part(pair, ' ', 1)) AS diagnosis_id",
        "bigint(split_part(pair, ' ', 2)) AS procedure_id",
        "approx_count",
        "total AS total_occurrences",
    )


def approx_unique_patients(
    spark: SparkSession, source_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Save the monthly patient sketches and use them to estimate distinct patients per period."""
    sketches = patient_sketches(StarSchemaView.of_extracts(spark, source_dir))
    return patients_by_period(
        TableStore(spark, summary_dir).save(PATIENT_SKETCHES, sketches)
    )


def approx_stay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of length of stay."""
    return stay_percentiles(StarSchemaView.of_extracts(spark, source_dir))


def approx_frequent_code_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent code pairs without keeping a count for every pair."""
    return frequent_pairs(Extracts(spark, source_dir))
