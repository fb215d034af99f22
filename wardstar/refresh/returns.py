"""Refresh the stored readmission flag, which depends on encounters arriving in later loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from wardstar.functions.dates import wall_clock
from wardstar.functions.numbers import percent
from wardstar.model.source_tables import ENCOUNTERS
from wardstar.model.spec import Tables
from wardstar.model.star_tables import DIM_SPECIALTY, FACT_ENCOUNTERS
from wardstar.operators.joins import union_by_name
from wardstar.refresh.changes import latest_valid_changes, set_aside_invalid_changes
from wardstar.refresh.encounters import upsert_visits, visits_of
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.build import ensure_warehouse_loaded
from wardstar.warehouse.facts import with_next_start, with_readmission_measures
from wardstar.warehouse.load import Warehouse
from wardstar.warehouse.star import StarSchema

RECOMPUTE_DAYS = 45
EXTRACTED_AT = datetime(2026, 1, 1)


def _recently_discharged(warehouse: Warehouse, days: int) -> Column:
    return col("discharge_date") >= wall_clock(
        warehouse.loaded_through() - timedelta(days=days)
    )


def ingest_new_encounters(
    warehouse: Warehouse, src: Tables, recompute_days: int = RECOMPUTE_DAYS
) -> StarSchema:
    """Load new encounters from the change feed and recompute readmissions for recent discharges.

    Facts discharged more than `recompute_days` before the last load are not updated.
    """
    in_window = _recently_discharged(warehouse, recompute_days)
    with warehouse.load("admit_arrivals") as load:
        changes = src["encounter_changes"]
        encounters = src["encounters"]
        set_aside_invalid_changes(load, changes)
        latest = latest_valid_changes(changes, load.rules).select(*ENCOUNTERS.columns)
        existing = encounters.join(latest, "encounter_id", "left_semi")
        inserts = load.stage(latest.join(existing, "encounter_id", "left_anti"))

        # Inserts can only move `next_encounter_date` earlier, so older encounters need not be read.
        recent_facts = load.star[FACT_ENCOUNTERS.name].filter(in_window)
        updated_facts = (
            with_next_start(recent_facts, inserts, "arrival", facts_are_visits=False)
            .filter(
                "least(arrival, next_encounter_date) IS DISTINCT FROM next_encounter_date"
            )
            .withColumn("next_encounter_date", col("arrival"))
        )
        load.rewrite(
            FACT_ENCOUNTERS, with_readmission_measures(updated_facts, load.rules)
        )

        history = visits_of(
            load, union_by_name([encounters, inserts]), inserts.select("patient_id")
        )
        upsert_visits(load, src, inserts, history)
        return load.publish()


def change_horizon(warehouse: Warehouse, days: int) -> StarSchema:
    """Set the readmission window to `days` for existing facts and future loads.

    The fact table stores `next_encounter_date`, so this is a single scan with no shuffle.
    """
    rules = replace(warehouse.star().rules, readmission_days=days)
    with warehouse.load("change_horizon", rules) as load:
        facts = load.star[FACT_ENCOUNTERS.name].withColumn(
            "was_flagged", col("is_readmit_30d")
        )
        changed = with_readmission_measures(facts, rules).filter(
            "is_readmit_30d != was_flagged"
        )
        load.rewrite(FACT_ENCOUNTERS, changed)
        return load.publish()


def compare_horizons(before: StarSchema, after: StarSchema) -> DataFrame:
    """Compare readmissions by specialty for two windows, naming columns by window length."""
    old_days = before.rules.readmission_days
    new_days = after.rules.readmission_days

    def select_index_stays(star: StarSchema, flag_col: str) -> DataFrame:
        return star.index_stays("specialty_key").withColumnRenamed(
            "is_readmit_30d", flag_col
        )

    total = count("flagged")
    n_before = count_if("was_flagged")
    n_after = count_if("flagged")
    measures = {
        "index_stays": total,
        f"readmissions_{old_days}d": n_before,
        f"readmissions_{new_days}d": n_after,
        "newly_flagged": n_after - n_before,
        f"rate_{new_days}d_pct": percent(n_after, total),
    }
    stays = union_by_name(
        [
            select_index_stays(before, "was_flagged"),
            select_index_stays(after, "flagged"),
        ]
    )
    totals = stays.groupBy("specialty_key").agg(
        *(v.alias(name) for name, v in measures.items())
    )
    return after.label(totals, DIM_SPECIALTY, "specialty_id").select(
        "specialty_id", *measures
    )


def refresh_readmissions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Ingest new encounters and compare recent discharges' readmission measures before and after.

    `extracted_at` is the timestamp of the encounters extract; only the initial load needs it.
    """
    src = Extracts(spark, source_dir)
    warehouse = ensure_warehouse_loaded(
        spark, src, warehouse_dir, FACT_ENCOUNTERS, extracted_at=extracted_at
    )
    in_window = _recently_discharged(warehouse, RECOMPUTE_DAYS)

    def select_measures(star: StarSchema, suffix: str) -> DataFrame:
        flag = f"is_readmit_30d readmit_{suffix}"
        days = f"days_to_next_encounter days_{suffix}"
        return (
            star[FACT_ENCOUNTERS.name]
            .filter(in_window)
            .selectExpr("encounter_id", flag, days)
        )

    before = select_measures(warehouse.star(), "before")
    return before.join(
        select_measures(ingest_new_encounters(warehouse, src), "after"), "encounter_id"
    ).select(
        "encounter_id", "readmit_before", "readmit_after", "days_before", "days_after"
    )


def backfill_readmission_horizon(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: int = 45,
) -> DataFrame:
    """Backfill readmission flags with a window of `days` and report the impact by specialty."""
    warehouse = ensure_warehouse_loaded(
        spark, Extracts(spark, source_dir), warehouse_dir, FACT_ENCOUNTERS
    )
    before = warehouse.star()
    return compare_horizons(before, change_horizon(warehouse, days))
