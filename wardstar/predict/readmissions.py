"""Readmission risk prediction and risk-adjusted readmission rates by specialty and provider."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)

from wardstar.functions.dates import completed_years, days, wall_clock
from wardstar.model.rules import DEFAULT_RULES
from wardstar.model.spec import Tables
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    DIM_DIAGNOSIS,
    DIM_PROVIDER,
    DIM_SPECIALTY,
)
from wardstar.operators.asof import count_in_ranges
from wardstar.operators.joins import look_up, union_by_name
from wardstar.predict.features import log_scale, stay_days, with_specialty
from wardstar.predict.linear import TEST, TRAIN, Features, predict_probability
from wardstar.reports.readmissions import verdict
from wardstar.reports.source_reports import index_stays
from wardstar.runtime.scratch import stage
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.facts import with_child_totals
from wardstar.warehouse.star import StarSchema
from wardstar.warehouse.view import StarSchemaView

# Training ends one readmission window before the test period to prevent label leakage. The test
# period ends one window before the end of the data, so test labels are not right-censored.
TEST_PERIOD = (datetime(2025, 7, 1), datetime(2025, 12, 1))
HISTORY_DAYS = (30, 180)


def _age_scale(age: Column) -> Column:
    return when(age >= 0, (age - 60) / 20)


def score_stays(
    src: Tables, test_period: tuple[datetime, datetime] = TEST_PERIOD
) -> DataFrame:
    """Predict each index stay's readmission `risk` from features available at discharge."""
    encounters = src["encounters"]
    discharge = col("discharge_date")
    lookback_ranges = {
        f"visits_{n}d": (discharge - days(n), discharge) for n in HISTORY_DAYS
    }
    stays = count_in_ranges(
        stage(index_stays(encounters).drop("encounter_type", "department_id")),
        encounters,
        by="patient_id",
        row_id="encounter_id",
        time="encounter_date",
        ranges=lookback_ranges,
    )
    stays = look_up(stays, src["patients"], "patient_id", {"date_of_birth": None})
    stays = with_child_totals(
        with_specialty(stays, src["providers"]), src, ["diagnosis_count"]
    )
    features = Features(
        numeric={
            "age": _age_scale(completed_years(col("date_of_birth"), discharge)),
            "stay": log_scale(stay_days()),
            "diagnoses": log_scale(nullifzero("diagnosis_count")),
            **{name: log_scale(name) for name in lookback_ranges},
        },
        categorical={
            "specialty": col("specialty_id"),
            "anonymous": isnull("patient_id"),
        },
    )
    test_start, test_end = map(wall_clock, test_period)
    split = (
        when(discharge < test_start - days(DEFAULT_RULES.readmission_days), TRAIN)
        .when((discharge >= test_start) & (discharge < test_end), TEST)
        .otherwise("other")
    )
    return predict_probability(
        stays.withColumn("split", split),
        features,
        label=col("is_readmit_30d"),
        is_train=col("split") == TRAIN,
        keep=["encounter_id", "split", "is_readmit_30d"],
    ).withColumnRenamed("prediction", "risk")


def _case_mix_risk(star: StarSchema) -> DataFrame:
    """Predict each index stay's readmission probability from age and diagnoses only."""
    stays = star.index_stays(
        "encounter_sk", "provider_key", "specialty_key", "age_at_encounter"
    )
    # An ICD-10 code's letter identifies its chapter (circulatory, respiratory, etc.).
    chapter_expr = "regexp_substr(upper(icd10_code), '[A-Z]') AS chapter"
    diagnosis_features = (
        star.label(star[BRIDGE_DIAGNOSES.name], DIM_DIAGNOSIS, chapter_expr)
        .groupBy("encounter_sk")
        .agg(
            count("*").alias("diagnoses"),
            expr(
                "min(CASE WHEN is_primary THEN ascii(chapter) END) AS primary_chapter"
            ),
        )
    )
    features = Features(
        numeric={
            "age": _age_scale(col("age_at_encounter")),
            "diagnoses": log_scale("diagnoses"),
        },
        categorical={"primary_chapter": col("primary_chapter")},
    )
    return predict_probability(
        stays.join(diagnosis_features, "encounter_sk", "left"),
        features,
        label=col("is_readmit_30d"),
        is_train=lit(True),
        keep=["provider_key", "specialty_key", "is_readmit_30d"],
    )


def adjusted_rates(star: StarSchema) -> DataFrame:
    """Compare observed and expected readmissions for each specialty and each provider.

    Uses indirect standardization: expected counts come from a case-mix model that excludes provider
    and specialty, and the adjusted rate is the hospital rate times the observed-to-expected ratio.
    """
    risk = col("prediction")
    measures = {
        "index_stays": count("*"),
        "readmissions": count_if("is_readmit_30d"),
        "expected_readmissions": F.sum(risk),
        "variance": F.sum(risk * (1 - risk)),
    }
    subtotals = _case_mix_risk(star).groupBy("provider_key", "specialty_key")
    subtotals = stage(
        subtotals.agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    unit_totals = union_by_name(
        star.label(
            subtotals.groupBy(dimension.id_column).agg(
                *(F.sum(m).alias(m) for m in measures)
            ),
            dimension,
            f"'{level}' AS level",
            f"{dimension.key[0]} AS unit_id",
            f"{name_col} AS unit_name",
        )
        for level, dimension, name_col in (
            ("specialty", DIM_SPECIALTY, "specialty_name"),
            ("provider", DIM_PROVIDER, "full_name"),
        )
    )
    hospital_rate = subtotals.selectExpr(
        "100 * sum(readmissions) / sum(index_stays)"
    ).scalar()
    ratio = try_divide("readmissions", "expected_readmissions")
    z_score = try_divide(expr("readmissions - expected_readmissions"), sqrt("variance"))
    return unit_totals.select(
        "level",
        "unit_id",
        "unit_name",
        "index_stays",
        "readmissions",
        "expected_readmissions",
        expr("100 * readmissions / index_stays AS crude_rate_pct"),
        ratio.alias("observed_to_expected"),
        (ratio * hospital_rate).alias("adjusted_rate_pct"),
        z_score.alias("z_score"),
        verdict(z_score).alias("verdict"),
    )


def readmission_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a readmission risk model on earlier stays and score every index stay."""
    return score_stays(Extracts(spark, source_dir))


def risk_adjusted_readmission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report readmission rates by specialty and provider, adjusted for age and diagnoses."""
    return adjusted_rates(StarSchemaView.of_extracts(spark, source_dir))
