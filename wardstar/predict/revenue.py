"""Estimate errors in reported revenue from pending claim denials and unbilled encounters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    nullifzero,
    when,
)

from wardstar.model.rules import (
    CLAIM_STATUSES,
    DEFAULT_RULES,
    DENIED,
    PENDING,
    BusinessRules,
)
from wardstar.model.spec import Tables
from wardstar.predict.features import (
    log_scale,
    stay_days,
    normalized_encounter_type,
    with_specialty,
)
from wardstar.predict.linear import (
    TEST,
    TRAIN,
    Features,
    predict_probability,
    predict_value,
)
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.facts import with_child_totals

TEST_FROM = date(2025, 7, 1)
# Insurers commonly set filing deadlines this many days after discharge.
FILING_DEADLINES = (30, 45, 60, 90)


def claims_with_visits(src: Tables) -> DataFrame:
    """Left join paid, denied and pending claims to their encounter and specialty."""
    claims = src["billing"].filter(col("claim_status").isin(*CLAIM_STATUSES))
    return with_specialty(
        claims.join(src["encounters"], "encounter_id", "left"), src["providers"]
    )


def score_claims(src: Tables, test_start: date = TEST_FROM) -> DataFrame:
    """Predict `denial_risk` for paid, denied and pending claims from features known at filing."""
    claims = claims_with_visits(src)
    status = col("claim_status")
    delay_days = datediff("claim_date", coalesce("discharge_date", "encounter_date"))
    delay_days = when(delay_days >= 0, delay_days)
    features = Features(
        numeric={
            "amount": log_scale("claim_amount") - 6,
            "delay": log_scale(delay_days),
        },
        categorical={
            "specialty": col("specialty_id"),
            "kind": normalized_encounter_type(),
            "deadlines_missed": sum(
                (delay_days > limit).cast("int") for limit in FILING_DEADLINES
            ),
        },
    )
    split = (
        when(status == PENDING, "score")
        .when(col("claim_date") >= test_start, TEST)
        .otherwise(TRAIN)
    )
    split_and_label = {
        "split": split,
        "is_denied": when(status != PENDING, status == DENIED),
    }
    return predict_probability(
        claims.withColumns(split_and_label),
        features,
        label=col("is_denied"),
        is_train=col("split") == TRAIN,
        keep=["billing_id", *split_and_label],
    ).withColumnRenamed("prediction", "denial_risk")


def estimate_revenue(
    src: Tables, test_start: date = TEST_FROM, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Predict revenue from care provided, for encounters that have revenue or were never billed.

    The model is fit on log revenue, so it estimates the median and is robust to outlier claims.
    """
    measures = [
        "diagnosis_count",
        "procedure_count",
        "filed_claim_count",
        "total_allowed_amount",
    ]
    encounters = with_child_totals(
        src["encounters"].filter(rules.is_loadable()), src, measures
    )
    encounters = encounters.filter("total_allowed_amount > 0 OR filed_claim_count = 0")
    features = Features(
        numeric={
            "stay": log_scale(stay_days()),
            "diagnoses": log_scale("diagnosis_count"),
            "procedures": log_scale("procedure_count"),
        },
        categorical={
            "specialty": col("specialty_id"),
            "kind": normalized_encounter_type(),
        },
    )
    split = (
        when(col("filed_claim_count") == 0, "score")
        .when(col("encounter_date") >= test_start, TEST)
        .otherwise(TRAIN)
    )
    actual_allowed = nullifzero("total_allowed_amount").cast("decimal(14,2)")
    split_and_label = {"split": split, "actual_allowed": actual_allowed}
    predictions = predict_value(
        with_specialty(encounters, src["providers"]).withColumns(split_and_label),
        features,
        label=log1p("actual_allowed"),
        is_train=col("split") == TRAIN,
        keep=["encounter_id", *split_and_label],
    )
    predicted_allowed = greatest(expm1("prediction"), lit(0.0))
    return predictions.withColumn("predicted_allowed", predicted_allowed).drop(
        "prediction"
    )


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a denial model on settled claims and score pending ones (reported as revenue)."""
    return score_claims(Extracts(spark, source_dir))


def unbilled_revenue_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a revenue model on billed encounters and estimate revenue for unbilled ones."""
    return estimate_revenue(Extracts(spark, source_dir))
