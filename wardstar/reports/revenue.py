"""Revenue, billing coverage and claim denial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rank,
    row_number,
    try_divide,
    when,
    year,
)

from wardstar.functions.numbers import sum_money, percent
from wardstar.model.rules import (
    CLAIM_STATUSES,
    DENIED,
    UNKNOWN,
    UNKNOWN_KEY,
    is_payable,
)
from wardstar.model.spec import Tables
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_ENCOUNTER_TYPE,
    DIM_SPECIALTY,
)
from wardstar.operators.joins import broadcast_if_small, look_up
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.star import StarSchema, admit_month
from wardstar.warehouse.view import StarSchemaView


def allocate_to_diagnoses(star: StarSchema) -> DataFrame:
    """Allocate each encounter's revenue evenly across its diagnoses, reconciling to the cent.

    Remainder cents go to the first diagnosis. Revenue from uncoded encounters goes to Unknown.
    """
    facts = star.facts("encounter_sk", "total_allowed_amount")
    joined = facts.join(star[BRIDGE_DIAGNOSES.name], "encounter_sk", "left")
    joined = joined.withColumn(
        "diagnosis_key", coalesce("diagnosis_key", lit(UNKNOWN_KEY))
    )
    # The bridge has one row per encounter and diagnosis, so the size of a window partition is
    # bounded by the number of diagnosis codes.
    window = Window.partitionBy("encounter_sk").orderBy(
        asc_nulls_last("diagnosis_sequence"), "diagnosis_id"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    codes = star.with_plain_unknown(DIM_DIAGNOSIS)
    ranked = codes.label(
        joined, DIM_DIAGNOSIS, "diagnosis_id", "icd10_code"
    ).withColumns(
        {
            "cents": expr("bigint(total_allowed_amount * 100)"),
            "position": row_number().over(window),
            "ways": count("*").over(unbounded_window),
        }
    )
    share = expr("(cents div ways + if(position = 1, cents % ways, 0)) * 0.01")
    return ranked.groupBy("diagnosis_id", "icd10_code").agg(
        count("*").alias("encounter_count"), sum_money(share).alias("allocated_allowed")
    )


def average_revenue(star: StarSchema) -> DataFrame:
    """Compute revenue per encounter by month and specialty. Unbilled encounters count as zero."""
    facts = star.facts("admit_date_key", "specialty_key", "total_allowed_amount")
    totals = facts.groupBy(admit_month(), "specialty_key").agg(
        count("*").alias("encounter_count"),
        sum_money("total_allowed_amount").alias("total_allowed"),
    )
    return star.label(totals, DIM_SPECIALTY, "specialty_id").selectExpr(
        "month",
        "specialty_id",
        "encounter_count",
        "total_allowed",
        "CAST(round(total_allowed / encounter_count, 2) AS decimal(14,2)) AS avg_allowed",
    )


def rank_specialties(star: StarSchema) -> DataFrame:
    """Compute each specialty's revenue, rank and share within each year. Ties share a rank."""
    facts = star.facts("admit_date_key", "specialty_key", "total_allowed_amount")
    totals = facts.groupBy(year(admit_month()).alias("year"), "specialty_key").agg(
        sum_money("total_allowed_amount").alias("total_allowed")
    )
    year_window = Window.partitionBy("year")
    share = try_divide(
        col("total_allowed").cast("double") * 100,
        F.sum("total_allowed").over(year_window),
    )
    specialties = star.with_plain_unknown(DIM_SPECIALTY)
    return specialties.label(
        totals, DIM_SPECIALTY, "specialty_id", "specialty_name"
    ).select(
        "year",
        "specialty_id",
        "specialty_name",
        "total_allowed",
        rank().over(year_window.orderBy(desc("total_allowed"))).alias("revenue_rank"),
        share.alias("share_pct"),
    )


def roll_up_calendar(star: StarSchema) -> DataFrame:
    """Roll up the fact table's additive measures by month, quarter, year and grand total."""
    count_cols = (
        "encounter_count",
        "diagnosis_count",
        "procedure_count",
        "claim_count",
    )
    measures = (*count_cols, "total_claim_amount", "total_allowed_amount")
    daily = star.facts("admit_date_key", *measures).groupBy("admit_date_key")
    daily = daily.agg(*(F.sum(name).alias(name) for name in measures))
    has_date = f"date_key != {UNKNOWN_KEY}"
    periods = star.label(
        daily,
        DIM_DATE,
        "year_month AS month",
        f"if({has_date}, concat(year, '-Q', quarter), '{UNKNOWN}') AS quarter",
        f"if({has_date}, string(year), '{UNKNOWN}') AS year",
        "'all' AS total",
        role="admit_date_key",
    ).unpivot(
        list(measures), ["month", "quarter", "year", "total"], "period_level", "period"
    )
    return periods.groupBy("period_level", "period").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        sum_money("total_claim_amount").alias("total_claimed"),
        sum_money("total_allowed_amount").alias("total_allowed"),
    )


def billing_outcomes(star: StarSchema) -> DataFrame:
    """Count encounters per billing outcome, by month and encounter type.

    The outcomes are: never billed, no payable claim, zero allowed amount, and with revenue.
    """
    facts = star.facts(
        "admit_date_key",
        "encounter_type_key",
        "filed_claim_count",
        "claim_count",
        "total_allowed_amount",
    )
    outcomes = {
        "encounter_count": "true",
        "never_billed": "filed_claim_count = 0",
        "no_payable_claim": "filed_claim_count > 0 AND claim_count = 0",
        "allowed_nothing": "claim_count > 0 AND total_allowed_amount = 0",
        "with_revenue": "total_allowed_amount != 0",
    }
    counts = facts.groupBy(admit_month(), "encounter_type_key").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in outcomes.items()
        )
    )
    labelled = star.label(counts, DIM_ENCOUNTER_TYPE, "type_name AS encounter_type")
    return labelled.select("month", "encounter_type", *outcomes)


def with_specialty_id(df: DataFrame, src: Tables) -> DataFrame:
    """Add the `specialty_id` of each encounter's provider, or Unknown if a lookup has no match."""
    specialties = broadcast_if_small(src["specialties"])
    providers = src["providers"].join(specialties, "specialty_id", "left_semi")
    encounters = src["encounters"].select("encounter_id", "provider_id")
    with_provider = df.join(encounters, "encounter_id", "left")
    return look_up(
        with_provider, providers, "provider_id", {"specialty_id": UNKNOWN_KEY}
    )


def claims_by_status(src: Tables) -> DataFrame:
    """Count all claims by specialty and status, and sum the payable and denied allowed amounts.

    `denied_allowed` is the amount by which including denied claims would overstate revenue.
    """
    status = col("claim_status")
    allowed = col("allowed_amount")
    status_filters = {
        f"{name.lower()}_claims": status == name for name in CLAIM_STATUSES
    }
    amount_filters = {
        "payable_allowed": is_payable(),
        "denied_allowed": status == DENIED,
    }
    per_encounter = src["billing"].groupBy("encounter_id")
    per_encounter = per_encounter.agg(
        count("*").alias("claim_count"),
        *(count_if(cond).alias(name) for name, cond in status_filters.items()),
        *(
            F.sum(when(cond, allowed)).alias(name)
            for name, cond in amount_filters.items()
        ),
    )
    return (
        with_specialty_id(per_encounter, src)
        .groupBy("specialty_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("claim_count", *status_filters)),
            expr(f"sum(claim_count - {' - '.join(status_filters)}) AS other_claims"),
            percent(F.sum("denied_claims"), F.sum("claim_count")).alias(
                "denial_rate_pct"
            ),
            *(sum_money(name).alias(name) for name in amount_filters),
        )
    )


def revenue_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue by diagnosis without double-counting encounter revenue."""
    return allocate_to_diagnoses(StarSchemaView.of_extracts(spark, source_dir))


def revenue_per_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report average revenue per encounter by month and specialty."""
    return average_revenue(StarSchemaView.of_extracts(spark, source_dir))


def specialty_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the specialties by revenue within each year."""
    return rank_specialties(StarSchemaView.of_extracts(spark, source_dir))


def revenue_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report volume and revenue by month, quarter, year and grand total."""
    return roll_up_calendar(StarSchemaView.of_extracts(spark, source_dir))


def billing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report encounters by billing outcome, breaking down the reasons for zero revenue."""
    return billing_outcomes(StarSchemaView.of_extracts(spark, source_dir))


def claim_denial_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report claim statuses and denial rates by specialty."""
    return claims_by_status(Extracts(spark, source_dir))
