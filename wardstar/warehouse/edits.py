"""Store records from the change feeds and apply them to the source tables.

An id's current row is its latest change record, or its extract row if it has no changes. The
warehouse stores the latest change per id, so neither a reload nor a late-arriving change can revert
it, and feed files can be retired once they are loaded.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from wardstar.model.source_tables import CHANGE_ORDER, CHANGE_FEED_BY_TABLE, PATIENTS
from wardstar.model.spec import Tables, TableSpec
from wardstar.model.star_tables import (
    DIM_PATIENT,
    LATEST_CHANGES,
    PATIENT_CHANGE_ORDER_COLUMNS,
)
from wardstar.operators.joins import union_by_name
from wardstar.operators.merge import last_per_key, filter_newer_rows
from wardstar.operators.pruning import exclude_keys
from wardstar.warehouse.load import LoadTransaction
from wardstar.warehouse.star import StarSchema


def upsert_latest_changes(
    load: LoadTransaction, table: TableSpec, changes: DataFrame
) -> DataFrame:
    """Upsert the latest change per id unless a newer one is stored, and return those applied."""
    spec = LATEST_CHANGES[table.name]
    latest = last_per_key(changes, spec.key, CHANGE_ORDER)
    if spec.name in load.star:
        latest = load.stage(latest)
        latest = filter_newer_rows(
            latest, load.star.matching(spec, latest), spec, CHANGE_ORDER
        )
    return load.rewrite(spec, latest)


def _read_stored_changes(star: StarSchema, table: TableSpec) -> DataFrame | None:
    if table is not PATIENTS:
        return star.get(LATEST_CHANGES[table.name].name)
    if DIM_PATIENT.name not in star:
        return None
    changed_patients = star[DIM_PATIENT.name].filter("last_change_id IS NOT NULL")
    return changed_patients.select(
        *PATIENTS.columns, *PATIENT_CHANGE_ORDER_COLUMNS.values()
    )


def apply_stored_changes(star: StarSchema, src: Tables) -> Tables:
    """Return `src` with the stored change records replacing the source rows with the same id."""
    updated_tables = {}
    for table in CHANGE_FEED_BY_TABLE:
        if (
            changes := _read_stored_changes(star, table)
        ) is not None and table.name in src:
            unchanged_rows = exclude_keys(src[table.name], changes, table.id_column)
            updated_tables[table.name] = union_by_name([unchanged_rows, changes])
    return ChainMap(updated_tables, src)
