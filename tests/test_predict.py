"""Evaluate models on held-out data and check for leakage of future information."""

from __future__ import annotations

import math
import random
from collections import ChainMap
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit

from tests.hospitals import at, day, sample_hospital
from tests.support import assert_matches_sql, index_by_first_column, write_extracts
from wardstar.plain_sql import with_shared_ctes
from wardstar.predict import readmissions, revenue

# Maps each model to its prediction column and the reference SQL for its remaining columns.
SCORED_ROWS = {
    readmissions.readmission_risk_model: (
        "risk",
        """SELECT encounter_id, readmitted AS is_readmit_30d,
                  CASE WHEN discharge_date < '2025-06-01' THEN 'train'
                       WHEN discharge_date < '2025-07-01' THEN 'other'
                       WHEN discharge_date < '2025-12-01' THEN 'test' ELSE 'other' END AS split
           FROM visits WHERE is_index""",
    ),
    revenue.claim_denial_model: (
        "denial_risk",
        """SELECT billing_id, nullif(claim_status, 'Pending') = 'Denied' AS is_denied,
                  CASE WHEN is_denied IS NULL THEN 'score'
                       WHEN claim_date >= '2025-07-01' THEN 'test' ELSE 'train' END AS split
           FROM billing WHERE claim_status IN ('Paid', 'Denied', 'Pending')""",
    ),
    revenue.unbilled_revenue_estimate: (
        "predicted_allowed",
        """SELECT encounter_id, nullif(revenue, 0) AS actual_allowed,
                  CASE WHEN revenue = 0 THEN 'score'
                       WHEN encounter_date >= '2025-07-01' THEN 'test' ELSE 'train' END AS split
           FROM facts
           WHERE revenue > 0
              OR NOT EXISTS (FROM billing b WHERE b.encounter_id = facts.encounter_id)""",
    ),
}


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("model", "label", "least_area", "most_bias"),
    [
        (readmissions.readmission_risk_model, "is_readmit_30d", 0.60, 0.1),
        (revenue.claim_denial_model, "is_denied", 0.62, 0.03),
    ],
)
def test_risk_models_meet_auc_and_bias_thresholds(
    spark, data_dir, model, label, least_area, most_bias
):
    test_pdf = model(spark, str(data_dir / "sf0.01")).where("split = 'test'").toPandas()
    labels = test_pdf[label].astype(bool)
    risks = test_pdf[SCORED_ROWS[model][0]]
    assert area_under_curve(labels, risks) >= least_area
    assert abs(risks.mean() - labels.mean()) <= most_bias
    assert risks.between(0, 1).all()


def test_revenue_estimates_beat_median_baseline_on_held_out_rows(spark, data_dir):
    scored_pdf = revenue.unbilled_revenue_estimate(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    actual = scored_pdf.actual_allowed.astype(float)
    is_test = scored_pdf.split == "test"
    baseline_mae = (
        (actual - actual[scored_pdf.split == "train"].median())[is_test].abs().mean()
    )
    assert (actual - scored_pdf.predicted_allowed)[
        is_test
    ].abs().mean() <= 0.7 * baseline_mae


@pytest.mark.parametrize("model", SCORED_ROWS, ids=lambda model: model.__name__)
def test_all_edge_case_rows_are_scored(spark, awkward, model):
    prediction_col, reference_sql = SCORED_ROWS[model]
    scored_df = model(spark, awkward.source_dir)
    assert_matches_sql(
        scored_df.drop(prediction_col),
        awkward.source_dir,
        with_shared_ctes(reference_sql),
    )
    assert all(0 <= row[prediction_col] < math.inf for row in scored_df.collect())


@pytest.mark.parametrize("test_from", ["2000-01-01", "2024-05-12"])
def test_denial_risk_is_zero_when_training_set_is_empty_or_has_no_denials(
    sample, test_from
):
    scored_df = revenue.score_claims(sample.src, day(test_from))
    assert [row.denial_risk for row in scored_df.collect()] == [0.0] * 3


def test_claim_scores_ignore_allowed_amounts_and_held_out_outcomes(awkward):
    status_expr = "if(claim_date >= '2025-07-01' AND claim_status = 'Paid', 'Denied', claim_status)"
    overrides = {"claim_status": expr(status_expr), "allowed_amount": lit(None)}
    src = ChainMap(
        {"billing": awkward.src["billing"].withColumns(overrides)}, awkward.src
    )
    before, after = (
        index_by_first_column(revenue.score_claims(tables))
        for tables in (awkward.src, src)
    )
    for billing_id, row in before.items():
        assert after[billing_id].denial_risk == pytest.approx(row.denial_risk, abs=1e-6)


def test_stay_scores_ignore_future_encounters(awkward):
    through_november_df = awkward.src["encounters"].where(
        "(encounter_date > '2025-11-30') IS NOT TRUE"
    )
    src = ChainMap({"encounters": through_november_df}, awkward.src)
    before, after = (
        index_by_first_column(readmissions.score_stays(tables))
        for tables in (awkward.src, src)
    )
    held_out_ids = [stay_id for stay_id, row in after.items() if row.split == "test"]
    assert any(
        before[stay_id].is_readmit_30d != after[stay_id].is_readmit_30d
        for stay_id in held_out_ids
    )
    for stay_id in held_out_ids:
        assert after[stay_id].risk == pytest.approx(before[stay_id].risk, abs=1e-6)


def test_risk_adjustment_controls_for_age_and_flags_excess_readmissions(
    spark, tmp_path
):
    # Synthetic providers: 11 has older patients, 12 and 13 younger, and 13 has excess readmissions.
    provider_profiles = {
        11: (1935, 0.6, 400),
        12: (1995, 0.1, 1200),
        13: (1995, 0.6, 60),
    }
    rng = random.Random(6)
    discharge = at("2024-05-01")
    tables = sample_hospital() | {
        "patients": [],
        "encounters": [],
        "encounter_diagnoses": [],
    }
    for provider_id, (
        birth_year,
        readmission_rate,
        num_stays,
    ) in provider_profiles.items():
        for patient_id in range(provider_id * 10_000, provider_id * 10_000 + num_stays):
            tables["patients"].append(
                (patient_id, None, None, day(f"{birth_year}-01-01"), None, None)
            )
            stay = (
                patient_id,
                patient_id,
                provider_id,
                "Inpatient",
                discharge,
                discharge,
                1,
            )
            tables["encounters"].append(stay)
            if rng.random() < readmission_rate:
                readmit_ts = discharge + timedelta(days=3)
                tables["encounters"].append(
                    (
                        -patient_id,
                        patient_id,
                        provider_id,
                        "ER",
                        readmit_ts,
                        readmit_ts,
                        1,
                    )
                )
    rates_df = readmissions.risk_adjusted_readmission(
        spark, write_extracts(tmp_path, tables)
    )
    providers = index_by_first_column(
        rates_df.where("level = 'provider'").drop("level")
    )
    assert providers[11].crude_rate_pct > 50 and providers[11].verdict == "noise"
    assert providers[13].observed_to_expected > 3 and providers[13].verdict == "above"
    observed = sum(row.readmissions for row in providers.values())
    expected = sum(row.expected_readmissions for row in providers.values())
    assert expected == pytest.approx(observed, rel=0.01)
