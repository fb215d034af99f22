"""SCD Type 2 patient history, so historical reports show the attributes valid at the time.

Each version has its own surrogate key, so distinct patients must be counted by `patient_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wardstar.functions.text import full_name
from wardstar.model.source_tables import PATIENT_ATTRIBUTES, PATIENTS
from wardstar.model.spec import Field, Tables, TableSpec
from wardstar.operators.asof import asof_latest
from wardstar.operators.constraints import conform_to_schema
from wardstar.operators.history import build_scd2_versions
from wardstar.operators.joins import join_on, union_by_name
from wardstar.operators.keys import assign_surrogate_keys, max_surrogate_key
from wardstar.operators.merge import last_per_key
from wardstar.operators.pruning import KeySet
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.load import LoadTransaction, Warehouse

# Full log of patient states. No-op updates are retained because a late-arriving change can be
# inserted just before one and turn it into a real change.
PATIENT_STATES = TableSpec(
    "patient_states",
    (
        *PATIENTS.plain_fields,
        Field("changed_at", "timestamp_ntz"),
        Field("change_id", "bigint"),
    ),
    key=("patient_id", "changed_at"),
    cluster_by="patient_id",
)
PATIENT_HISTORY = TableSpec(
    "patient_history",
    (
        Field("patient_id", "bigint", required=True),
        Field("version_number", "int", required=True),
        Field("patient_key", "bigint", required=True, unique=True),
        *PATIENTS.plain_fields[1:],
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz"),
        Field("is_current", "boolean", required=True),
    ),
    key=("patient_id", "valid_from"),
    surrogate="patient_key",
    cluster_by="patient_id",
)


def patient_states(src: Tables) -> DataFrame:
    """Union the patients extract, which has no change timestamp, with the change feed."""
    return union_by_name([src["patients"], src["patient_changes"]])


def record_history(load: LoadTransaction, states: DataFrame) -> None:
    """Upsert patient states, in any order, and rebuild SCD2 versions for the affected patients.

    `states` holds change records, rows of the patients extract (unbounded `valid_from`), or both.
    Existing versions keep their surrogate keys.
    """
    states = conform_to_schema(states, PATIENT_STATES.fields)
    existing = load.star.get(PATIENT_HISTORY.name)
    if existing is not None:
        affected_ids = KeySet.of(
            load.stage(states.select("patient_id").distinct()), "patient_id"
        )
        states = union_by_name(
            [load.star.rows_of(PATIENT_STATES, affected_ids), states]
        )
    states = last_per_key(states, PATIENT_STATES.key, ["change_id"])
    states = load.rewrite(PATIENT_STATES, states, by=["patient_id"])

    key_cols = PATIENT_HISTORY.key
    sk_col = PATIENT_HISTORY.id_column
    history = build_scd2_versions(
        states, by="patient_id", time="changed_at", attributes=PATIENT_ATTRIBUTES
    )
    if existing is not None:
        existing_keys = load.star.rows_of(PATIENT_HISTORY, affected_ids).select(
            *key_cols, sk_col
        )
        history = join_on(history, existing_keys, key_cols, "left", null_safe=True)
    keyed = assign_surrogate_keys(
        history, key_cols, sk_col, max_surrogate_key(existing, sk_col)
    )
    load.rewrite(PATIENT_HISTORY, keyed, by=["patient_id"])


def with_patient_at_visit(encounters: DataFrame, states: DataFrame) -> DataFrame:
    """Join each encounter to its patient's attributes as of the encounter start, if available."""
    joined = asof_latest(
        encounters,
        states,
        by="patient_id",
        row_id="encounter_id",
        at="encounter_date",
        time="changed_at",
        tie="change_id",
        value=struct(full_name().alias("full_name"), "gender", "date_of_birth"),
        name="state",
    )
    return joined.selectExpr(
        "encounter_id", "patient_id", "state IS NOT NULL matched", "state.*"
    )


def patient_history_scd2(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, publish and return the SCD2 patient history from the extract and change feed."""
    src = Extracts(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load("patient_history") as load:
        record_history(load, patient_states(src))
        return load.publish()[PATIENT_HISTORY.name]


def encounters_by_patient_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each encounter with the patient's point-in-time name, gender and birth date."""
    src = Extracts(spark, source_dir)
    return with_patient_at_visit(src["encounters"], patient_states(src))
