"""Maintain exact distinct counts incrementally by tracking the keys each job has already counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardstar.model.spec import Field, Tables, TableSpec
from wardstar.operators.cooccurrence import distinct_pairs
from wardstar.operators.joins import union_by_name
from wardstar.operators.pruning import KeySet
from wardstar.operators.skew import repartition_for_grouping
from wardstar.reports.common import VOLUME_GROUP
from wardstar.reports.source_reports import visit_month, with_specialty_name
from wardstar.sources.extracts import Extracts
from wardstar.streaming.runner import StreamJob
from wardstar.warehouse.load import LoadTransaction, Warehouse

_GROUP_FIELDS = (
    Field("month", "date"),
    Field("specialty_name", "string"),
    Field("encounter_type", "string"),
)
MONTHLY_VOLUME = TableSpec(
    "monthly_volume",
    (
        *_GROUP_FIELDS,
        Field("total_encounters", "bigint", required=True),
        Field("unique_patients", "bigint", required=True),
    ),
    key=VOLUME_GROUP,
)
COUNTED_PATIENTS = TableSpec(
    "counted_patients",
    (*_GROUP_FIELDS, Field("patient_id", "bigint", required=True)),
    key=(*VOLUME_GROUP, "patient_id"),
    cluster_by="patient_id",
)
PAIR_COUNTS = TableSpec(
    "pair_counts",
    (
        Field("diagnosis_id", "bigint", required=True),
        Field("procedure_id", "bigint", required=True),
        Field("encounter_count", "bigint", required=True),
    ),
    key=("diagnosis_id", "procedure_id"),
)
COUNTED_CODES = TableSpec(
    "counted_codes",
    (
        Field("encounter_id", "bigint", required=True),
        Field("is_diagnosis", "boolean", required=True),
        Field("code_id", "bigint", required=True),
    ),
    key=("encounter_id", "is_diagnosis", "code_id"),
    cluster_by="encounter_id",
)


def update_monthly_volume(
    load: LoadTransaction, src: Tables, visits: DataFrame
) -> None:
    """Add new visits to `MONTHLY_VOLUME`, counting each patient once per group across batches."""
    per_patient = with_specialty_name(visits, src).groupBy(
        visit_month(), *COUNTED_PATIENTS.key[1:]
    )
    per_patient = load.stage(per_patient.agg(count("*").alias("total_encounters")))
    identified_patients = per_patient.filter("patient_id IS NOT NULL")
    new_patients = load.insert_missing(
        COUNTED_PATIENTS, identified_patients, is_batch=True
    )
    increments = union_by_name([per_patient.drop("patient_id"), new_patients]).groupBy(
        *VOLUME_GROUP
    )
    load.accumulate(
        MONTHLY_VOLUME,
        increments.agg(
            F.sum("total_encounters").alias("total_encounters"),
            count("patient_id").alias("unique_patients"),
        ),
    )


def union_code_streams(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Union the diagnosis and procedure streams so one checkpoint tracks the offsets of both."""
    return union_by_name(
        [
            diagnoses.selectExpr(
                "encounter_id", "true is_diagnosis", "diagnosis_id code_id"
            ),
            procedures.selectExpr(
                "encounter_id", "false is_diagnosis", "procedure_id code_id"
            ),
        ]
    )


def _pairs(diagnosis_source: DataFrame, procedure_source: DataFrame) -> DataFrame:
    return distinct_pairs(
        diagnosis_source.filter("is_diagnosis").selectExpr(
            "encounter_id", "code_id diagnosis_id"
        ),
        procedure_source.filter("!is_diagnosis").selectExpr(
            "encounter_id", "code_id procedure_id"
        ),
        by="encounter_id",
    )


def count_pairs(load: LoadTransaction, codes: DataFrame) -> None:
    """Increment `PAIR_COUNTS` for each new pair formed by a `union_code_streams` micro-batch."""
    codes = repartition_for_grouping(codes.dropna(), "encounter_id").distinct()
    if COUNTED_CODES.name in load.star:
        codes = load.stage(codes)
        encounter_ids = KeySet.of(codes, "encounter_id", is_unique=False)
        existing = load.stage(load.star.rows_of(COUNTED_CODES, encounter_ids))
        inserted = load.insert_missing(COUNTED_CODES, codes, is_batch=True)
        pairs = union_by_name(
            [
                _pairs(inserted, union_by_name([existing, inserted])),
                _pairs(existing, inserted),
            ]
        )
    else:
        inserted = load.insert_missing(COUNTED_CODES, codes)
        pairs = _pairs(inserted, inserted)
    increments = pairs.groupBy(*PAIR_COUNTS.key).agg(
        count("*").alias("encounter_count")
    )
    load.accumulate(PAIR_COUNTS, increments)


def volume_job(warehouse: Warehouse, src: Tables) -> StreamJob:
    """Create the monthly volume job for `encounters`, using providers and specialties from `src`."""
    return StreamJob(
        warehouse,
        "monthly_volume",
        lambda load, batch: update_monthly_volume(load, src, batch),
    )


def pair_job(warehouse: Warehouse) -> StreamJob:
    """Create the pair count job for a stream built by `union_code_streams`."""
    return StreamJob(warehouse, "pair_counts", count_pairs)


def stream_monthly_encounters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available visits and return the monthly volume report."""
    src = Extracts(spark, source_dir)
    job = volume_job(Warehouse(spark, warehouse_dir), src)
    job.catch_up(src.stream("encounters"))
    return job.table(MONTHLY_VOLUME)


def stream_code_pair_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available diagnoses and procedures and return the cumulative pair counts."""
    src = Extracts(spark, source_dir)
    job = pair_job(Warehouse(spark, warehouse_dir))
    job.catch_up(
        union_code_streams(
            *map(src.stream, ("encounter_diagnoses", "encounter_procedures"))
        )
    )
    return job.table(PAIR_COUNTS)
