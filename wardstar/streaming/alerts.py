"""Raise one readmission alert per inpatient stay once both it and a return visit have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from wardstar.functions.dates import days
from wardstar.model.rules import is_index_stay
from wardstar.model.spec import Field, TableSpec
from wardstar.operators.pruning import KeySet
from wardstar.reports.readmissions import days_to_next_visit, with_next_visit
from wardstar.sources.extracts import Extracts
from wardstar.streaming.runner import StreamJob
from wardstar.warehouse.load import LoadTransaction, Warehouse

READMISSION_ALERTS = TableSpec(
    "readmission_alerts",
    (
        Field("encounter_id", "bigint", required=True),
        Field("patient_id", "bigint", required=True),
        Field("discharge_date", "timestamp_ntz", required=True),
        Field("return_encounter_id", "bigint", required=True),
        Field("return_date", "timestamp_ntz", required=True),
        Field("days_to_return", "int", required=True),
    ),
    key=("encounter_id",),
    cluster_by="encounter_id",
)
# State table of all visits seen so far, since a return visit may arrive before its index stay.
# `discharge_date` is populated only for index stays.
WATCHED_VISITS = TableSpec(
    "watched_visits",
    (
        Field("encounter_id", "bigint", required=True),
        Field("patient_id", "bigint", required=True),
        Field("encounter_date", "timestamp_ntz"),
        Field("discharge_date", "timestamp_ntz"),
    ),
    key=("patient_id", "encounter_id"),
    cluster_by="patient_id",
)


def _is_affected() -> Column:
    return col("discharge_date").between(col("earliest"), col("latest"))


def find_visits_near_spans(
    visits: DataFrame, spans: DataFrame, readmission_window: Column
) -> DataFrame:
    """Return visits discharged within their patient's time span, plus candidate return visits."""
    is_return_candidate = col("encounter_date").between(
        col("earliest"), col("latest") + readmission_window
    )
    return visits.join(spans, "patient_id").filter(_is_affected() | is_return_candidate)


def _find_alert_candidates(
    load: LoadTransaction, new_visits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Find stays whose alerts `new_visits` may create or update, and their candidate return visits."""
    readmission_window = days(load.rules.readmission_days)
    encounter_date = col("encounter_date")
    discharge_date = col("discharge_date")
    spans = load.stage(
        new_visits.groupBy("patient_id").agg(
            F.min(least(encounter_date - readmission_window, discharge_date)).alias(
                "earliest"
            ),
            F.max(greatest(encounter_date, discharge_date)).alias("latest"),
        )
    )
    visit_history = load.star.rows_of(WATCHED_VISITS, KeySet.of(spans, "patient_id"))
    candidates = load.stage(
        find_visits_near_spans(visit_history, spans, readmission_window)
    )
    return candidates.filter(_is_affected()), candidates


def raise_alerts(load: LoadTransaction, visits: DataFrame) -> None:
    """Record a micro-batch of visits and upsert the alerts for the affected stays."""
    is_first_batch = WATCHED_VISITS.name not in load.star
    index_discharge = when(is_index_stay(), col("discharge_date"))
    visits = visits.dropna(subset="patient_id").withColumn(
        "discharge_date", index_discharge
    )
    new_visits = load.insert_missing(WATCHED_VISITS, visits, is_batch=True)
    stays, return_visits = (
        (new_visits, new_visits)
        if is_first_batch
        else _find_alert_candidates(load, new_visits)
    )
    matched = with_next_visit(stays.filter("discharge_date IS NOT NULL"), return_visits)
    alerts = matched.filter(
        load.rules.is_return(col("next.encounter_date"))
    ).withColumns(
        {
            "return_encounter_id": col("next.encounter_id"),
            "return_date": col("next.encounter_date"),
            "days_to_return": days_to_next_visit(),
        }
    )
    load.upsert(READMISSION_ALERTS, alerts, is_batch=True)


def alert_job(warehouse: Warehouse) -> StreamJob:
    """Create the readmission alert job for the `encounters` stream."""
    return StreamJob(warehouse, "readmission_alerts", raise_alerts)


def stream_readmission_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available visits and return every alert raised so far."""
    job = alert_job(Warehouse(spark, warehouse_dir))
    job.catch_up(Extracts(spark, source_dir).stream("encounters"))
    return job.table(READMISSION_ALERTS)
