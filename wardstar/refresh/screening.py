"""Validate patient changes against the patient table's constraints before applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, size, struct

from wardstar.functions.text import matching_condition_names
from wardstar.model.source_tables import CHANGE_ORDER, PATIENT_CHANGES, PATIENTS
from wardstar.operators.constraints import length_violations
from wardstar.operators.joins import look_up, union_by_name
from wardstar.runtime.session import run_concurrently
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import Snapshot, TableStore

ACCEPTED = "accepted_patient_changes"
REJECTED = "rejected_patient_changes"


def resolve_mrn_owners(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Map each `mrn` to its lowest existing `patient_id`, or else the first patient assigned it."""
    # Existing patients take precedence: their change timestamp is null, and nulls sort first.
    precedence = struct(*CHANGE_ORDER, "patient_id")
    candidates = union_by_name([patients, changes]).filter("mrn IS NOT NULL")
    return candidates.groupBy("mrn").agg(
        min_by("patient_id", precedence).alias("owner_id")
    )


def with_broken_rules(changes: DataFrame, mrn_owners: DataFrame) -> DataFrame:
    """Deduplicate changes and add `broken_rules`, a possibly empty array of violated rule names."""
    violations = length_violations(PATIENTS) | {
        "mrn_unique": expr("owner_id != patient_id")
    }
    joined = look_up(changes.distinct(), mrn_owners, "mrn", {"owner_id": None})
    return joined.select(
        *changes.columns, matching_condition_names(violations).alias("broken_rules")
    )


def screen_patient_changes(
    store: TableStore, patients: DataFrame, changes: DataFrame
) -> Snapshot:
    """Publish each distinct change in full to `ACCEPTED`, or to `REJECTED` with `broken_rules`."""
    with store.draft() as draft:
        mrn_owners = draft.stage(resolve_mrn_owners(patients, changes))
        validated = draft.stage(with_broken_rules(changes, mrn_owners))
        is_valid = size("broken_rules") == 0
        run_concurrently(
            changes.sparkSession,
            [
                lambda: draft.replace(
                    ACCEPTED, validated.filter(is_valid).drop("broken_rules")
                ),
                lambda: draft.replace(REJECTED, validated.filter(~is_valid)),
            ],
        )
        return draft.publish()


def validate_patient_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the change feed into accepted and rejected records and return one row per violation."""
    src = Extracts(spark, source_dir).verified([PATIENTS, PATIENT_CHANGES])
    store = TableStore(spark, output_dir)
    rejected = screen_patient_changes(store, src["patients"], src["patient_changes"])[
        REJECTED
    ]
    return rejected.selectExpr(
        "change_id", "explode(broken_rules) AS rule_name", "patient_id"
    )
