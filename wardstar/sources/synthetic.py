"""Generate clean source tables of any size for volume tests.

Every value is a function of the seed and the row's id, so the same seed produces the same tables on
any cluster. All names and codes are clearly synthetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    floor,
    format_string,
    lit,
    when,
)

from wardstar.functions.dates import wall_clock
from wardstar.functions.draws import RowRandomGenerator
from wardstar.model import source_tables as tables
from wardstar.model.rules import DENIED, EMERGENCY, INPATIENT, OUTPATIENT, PAID, PENDING
from wardstar.model.spec import Tables, TableSpec
from wardstar.operators.constraints import conform_to_schema
from wardstar.operators.joins import union_by_name
from wardstar.operators.keys import expand_with_ids
from wardstar.operators.merge import MergeBatch
from wardstar.runtime.session import run_concurrently
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import Transaction, Snapshot, TableStore


@dataclass(frozen=True)
class VisitProfile:
    """An encounter type's share of visits, and the ranges of its duration and billed amount."""

    share: float
    hours: tuple[float, float]
    claim: tuple[float, float]


# Distribution parameters for the generated data.
VISIT_PROFILES = {
    OUTPATIENT: VisitProfile(0.70, hours=(0.5, 2.5), claim=(150, 600)),
    EMERGENCY: VisitProfile(0.18, hours=(2, 12), claim=(800, 3000)),
    INPATIENT: VisitProfile(0.12, hours=(24, 240), claim=(6000, 40000)),
}
VISITS_PER_PATIENT = 10
FIRST_VISIT = datetime(2024, 1, 1)
VISIT_DAYS = 730
FIRST_BIRTH, BIRTH_DAYS = date(1930, 1, 1), 33000
HOME_DEPARTMENT_SHARE = 0.90
DIAGNOSES_PER_VISIT = {1: 1, 2: 2, 3: 2, 4: 1}
PROCEDURES_PER_VISIT = {0: 1, 1: 2, 2: 2, 3: 1}
BILLED_SHARE = 0.88
ALLOWED_SHARE = (0.55, 0.90)
FILING_DAYS = (1, 21)
CLAIM_STATUS_SHARES = {PAID: 0.80, PENDING: 0.12, DENIED: 0.08}
CREDENTIALS = ("MD", "DO", "NP", "PA")

# Id ranges. Lower ids and the three sample provider ids are reserved for handwritten sample rows.
SPECIALTY_IDS = range(1, 9)
DEPARTMENT_IDS = range(1, 13)
SAMPLE_PROVIDER_IDS = range(101, 104)
PROVIDER_IDS = range(201, 261)
DIAGNOSIS_IDS = range(3001, 3061)
PROCEDURE_IDS = range(4001, 4041)
FIRST_IDS = {
    "patients": 2000,
    "encounters": 10000,
    "encounter_diagnoses": 100001,
    "encounter_procedures": 200001,
    "billing": 300001,
}

DEFAULT_SEED = 42
ROWS_PER_TASK = (25_000, 2_000_000)


class SyntheticRowsExist(RuntimeError):
    """The target already has rows in the id ranges that the generator uses."""


def _ids(spark: SparkSession, ids: range, column_name: str) -> DataFrame:
    min_tasks, max_tasks = (
        math.ceil(len(ids) / rows) for rows in reversed(ROWS_PER_TASK)
    )
    num_partitions = max(
        1, min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism)
    )
    return spark.range(ids.start, ids.stop, numPartitions=num_partitions).toDF(
        column_name
    )


def _round_robin_sql(ids: range) -> str:
    """Return SQL that assigns providers to `ids` round-robin, based on `provider_id % 100`."""
    return f"{ids.start} + provider_id % 100 % {len(ids)}"


def generate_lookup_tables(spark: SparkSession) -> dict[TableSpec, DataFrame]:
    """Generate the five fixed-size lookup tables."""
    provider_ids = (SAMPLE_PROVIDER_IDS, PROVIDER_IDS)
    providers = union_by_name(_ids(spark, ids, "provider_id") for ids in provider_ids)
    return {
        tables.SPECIALTIES: _ids(spark, SPECIALTY_IDS, "specialty_id").selectExpr(
            "*",
            "format_string('Specialty %d', specialty_id) AS specialty_name",
            "format_string('SP%d', specialty_id) AS specialty_code",
        ),
        tables.DEPARTMENTS: _ids(spark, DEPARTMENT_IDS, "department_id").selectExpr(
            "*",
            "format_string('Department %d', department_id) AS department_name",
            "1 + department_id % 6 AS floor_number",
            "10 + department_id AS capacity",
        ),
        tables.PROVIDERS: providers.selectExpr(
            "*",
            "'Provider' AS first_name",
            "string(provider_id) AS last_name",
            f"array{CREDENTIALS}[provider_id % {len(CREDENTIALS)}] AS credential",
            f"{_round_robin_sql(SPECIALTY_IDS)} AS specialty_id",
            f"{_round_robin_sql(DEPARTMENT_IDS)} AS department_id",
        ),
        tables.DIAGNOSIS_CODES: _ids(spark, DIAGNOSIS_IDS, "diagnosis_id").selectExpr(
            "*",
            "format_string('D%03d.0', diagnosis_id % 1000) AS icd10_code",
            "format_string('Diagnosis %d', diagnosis_id % 1000) AS icd10_description",
        ),
        tables.PROCEDURE_CODES: _ids(spark, PROCEDURE_IDS, "procedure_id").selectExpr(
            "*",
            "format_string('90%03d', procedure_id % 1000) AS cpt_code",
            "format_string('Procedure %d', procedure_id % 1000) AS cpt_description",
        ),
    }


def generate_patients(spark: SparkSession, ids: range, seed: int) -> DataFrame:
    rng = RowRandomGenerator(seed, "patient_id")
    birth_date = date_add(
        lit(FIRST_BIRTH), rng.integer("birth", 0, BIRTH_DAYS).cast("int")
    )
    return _ids(spark, ids, "patient_id").withColumns(
        {
            "first_name": lit("Patient"),
            "last_name": col("patient_id").cast("string"),
            "date_of_birth": birth_date,
            "gender": rng.weighted("gender", {"M": 1, "F": 1}),
            "mrn": format_string("MRN%09d", "patient_id"),
        }
    )


def _draw_by_type(rng: RowRandomGenerator, attribute: str) -> Column:
    """Sample uniformly from the `attribute` range configured for the row's encounter type."""
    return coalesce(
        *(
            when(
                col("encounter_type") == name,
                rng.uniform(attribute, *getattr(profile, attribute)),
            )
            for name, profile in VISIT_PROFILES.items()
        )
    )


def generate_encounters(
    spark: SparkSession, ids: range, patient_ids: range, seed: int
) -> DataFrame:
    rng = RowRandomGenerator(seed, "encounter_id")

    def sample_id(label: str, id_range: range) -> Column:
        return rng.integer(label, id_range.start, id_range.stop - 1)

    def to_interval(seconds: Column) -> Column:
        return expr("INTERVAL 1 SECOND") * floor(seconds)

    type_weights = {name: profile.share for name, profile in VISIT_PROFILES.items()}
    start_ts = wall_clock(FIRST_VISIT) + to_interval(
        rng.uniform("start", 0, VISIT_DAYS * 86400)
    )
    encounters = _ids(spark, ids, "encounter_id").withColumns(
        {
            "patient_id": sample_id("patient", patient_ids),
            "provider_id": sample_id("provider", PROVIDER_IDS),
            "encounter_type": rng.weighted("type", type_weights),
            "encounter_date": start_ts,
        }
    )
    end_ts = col("encounter_date") + to_interval(_draw_by_type(rng, "hours") * 3600)
    use_home_dept = rng.uniform("at home") < HOME_DEPARTMENT_SHARE
    home_dept = expr(_round_robin_sql(DEPARTMENT_IDS))
    random_dept = sample_id("department", DEPARTMENT_IDS)
    return encounters.withColumns(
        {
            "discharge_date": end_ts,
            "department_id": when(use_home_dept, home_dept).otherwise(random_dept),
        }
    )


def _generate_child_rows(
    encounters: DataFrame, spec: TableSpec, count: Column
) -> DataFrame:
    return expand_with_ids(
        encounters.withColumn("children", count),
        order="encounter_id",
        count="children",
        first_id=FIRST_IDS[spec.name],
        id_name=spec.id_column,
        position_name="position",
    )


def _distinct_code(
    rng: RowRandomGenerator, label: str, code_ids: range, max_codes: int
) -> Column:
    """Select a code by random offset and stride, capping the stride so a visit has no duplicates."""
    offset = rng.integer(f"{label} start", 0, len(code_ids) - 1)
    stride = rng.integer(f"{label} step", 1, len(code_ids) // max_codes)
    return (offset + stride * col("position")) % len(code_ids) + code_ids.start


def generate_diagnoses(encounters: DataFrame, seed: int) -> DataFrame:
    rng = RowRandomGenerator(seed, "encounter_id")
    count = rng.weighted("diagnoses", DIAGNOSES_PER_VISIT)
    code_id = _distinct_code(rng, "diagnosis", DIAGNOSIS_IDS, max(DIAGNOSES_PER_VISIT))
    return _generate_child_rows(
        encounters, tables.ENCOUNTER_DIAGNOSES, count
    ).withColumns({"diagnosis_id": code_id, "diagnosis_sequence": col("position")})


def generate_procedures(encounters: DataFrame, seed: int) -> DataFrame:
    rng = RowRandomGenerator(seed, "encounter_id")
    count = rng.weighted("procedures", PROCEDURES_PER_VISIT)
    code_id = _distinct_code(rng, "procedure", PROCEDURE_IDS, max(PROCEDURES_PER_VISIT))
    return _generate_child_rows(
        encounters, tables.ENCOUNTER_PROCEDURES, count
    ).withColumns(
        {"procedure_id": code_id, "procedure_date": col("encounter_date").cast("date")}
    )


def generate_billing(encounters: DataFrame, seed: int) -> DataFrame:
    rng = RowRandomGenerator(seed, "encounter_id")
    count = (rng.uniform("billed") < BILLED_SHARE).cast("int")
    claim_amount = _draw_by_type(rng, "claim").cast("decimal(12,2)")
    filing_delay = rng.integer("filing", *FILING_DAYS).cast("int")
    claims = _generate_child_rows(encounters, tables.BILLING, count).withColumn(
        "claim_amount", claim_amount
    )
    return claims.withColumns(
        {
            "allowed_amount": col("claim_amount")
            * rng.uniform("allowed", *ALLOWED_SHARE),
            "claim_date": date_add(col("encounter_date").cast("date"), filing_delay),
            "claim_status": rng.weighted("status", CLAIM_STATUS_SHARES),
        }
    )


def _assert_no_synthetic_rows(existing: Tables) -> None:
    for spec in tables.EXTRACTS:
        if spec.name in FIRST_IDS and spec.name in existing:
            conflicts = existing[spec.name].filter(
                col(spec.id_column) >= FIRST_IDS[spec.name]
            )
            if not conflicts.isEmpty():
                raise SyntheticRowsExist(
                    f"{spec.name} already has ids from {FIRST_IDS[spec.name]} up"
                )


def _insert_missing(draft: Transaction, spec: TableSpec, rows: DataFrame) -> DataFrame:
    merge_batch = MergeBatch(
        spec, draft.get(spec.name), conform_to_schema(rows, spec.fields)
    )
    return draft.append(spec.name, merge_batch.missing())


def write_synthetic_tables(
    store: TableStore, encounter_count: int, seed: int = DEFAULT_SEED
) -> Snapshot:
    """Publish the ten source tables atomically, preserving any sample rows already in `store`.

    Raises `SyntheticRowsExist` if the store already has rows in the synthetic id ranges.
    """
    spark = store.location.spark
    patient_count = math.ceil(encounter_count / VISITS_PER_PATIENT)
    patient_ids = range(FIRST_IDS["patients"], FIRST_IDS["patients"] + patient_count)
    encounter_ids = range(
        FIRST_IDS["encounters"], FIRST_IDS["encounters"] + encounter_count
    )
    generators = {
        tables.ENCOUNTER_DIAGNOSES: generate_diagnoses,
        tables.ENCOUNTER_PROCEDURES: generate_procedures,
        tables.BILLING: generate_billing,
    }
    with store.draft() as draft:
        _assert_no_synthetic_rows(draft)
        encounters = generate_encounters(spark, encounter_ids, patient_ids, seed)
        encounters = _insert_missing(draft, tables.ENCOUNTERS, encounters)

        def write_child_table(spec: TableSpec) -> None:
            _insert_missing(draft, spec, generators[spec](encounters, seed))

        reference_tables = generate_lookup_tables(spark)
        reference_tables[tables.PATIENTS] = generate_patients(spark, patient_ids, seed)
        writes = [partial(write_child_table, spec) for spec in generators]
        writes += [
            partial(_insert_missing, draft, spec, rows)
            for spec, rows in reference_tables.items()
        ]
        run_concurrently(spark, writes)
        return draft.publish()


def generate_volume_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic tables matching the source encounter count, and return the encounters.

    Each row includes its claim and its diagnosis and procedure counts, read back from the tables.
    """
    encounter_count = Extracts(spark, source_dir)["encounters"].count()
    snapshot = write_synthetic_tables(
        TableStore(spark, target_dir), encounter_count, seed
    )
    codes = union_by_name(
        [snapshot["encounter_diagnoses"], snapshot["encounter_procedures"]]
    )
    code_counts = codes.groupBy("encounter_id").agg(
        expr("int(count(diagnosis_id)) AS diagnosis_count"),
        expr("int(count(procedure_id)) AS procedure_count"),
    )
    encounters = snapshot["encounters"].join(code_counts, "encounter_id", "left")
    return encounters.join(snapshot["billing"], "encounter_id", "left").select(
        "encounter_id",
        "patient_id",
        "provider_id",
        "department_id",
        "encounter_type",
        "encounter_date",
        "discharge_date",
        "diagnosis_count",
        "procedure_count",
        "claim_amount",
        "allowed_amount",
        "claim_status",
    )
