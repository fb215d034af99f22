"""Build warehouse tables from the sources in foreign key dependency order."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import SparkSession

from wardstar.model.rules import BusinessRules
from wardstar.model.source_tables import EXTRACTS
from wardstar.model.spec import Tables, TableSpec
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    FACT_ENCOUNTERS,
    STAR_TABLES,
)
from wardstar.runtime.session import background_jobs
from wardstar.sources.extracts import get_delivery_id
from wardstar.sources.literals import inline_rows
from wardstar.warehouse.bridges import load_diagnosis_bridge, load_procedure_bridge
from wardstar.warehouse.dimensions import load_dimension
from wardstar.warehouse.edits import apply_stored_changes
from wardstar.warehouse.facts import load_facts
from wardstar.warehouse.load import LoadTransaction, Warehouse
from wardstar.warehouse.star import StarSchema


def _parents(spec: TableSpec) -> set[str]:
    return {field.references.name for field in spec.fields if field.references}


def with_parents(tables: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the given tables and every table they reference, directly or transitively."""
    required_names = {spec.name for spec in tables}
    for spec in reversed(STAR_TABLES):
        if spec.name in required_names:
            required_names |= _parents(spec)
    return [spec for spec in STAR_TABLES if spec.name in required_names]


def _load_table(load: LoadTransaction, src: Tables, spec: TableSpec) -> None:
    if spec is FACT_ENCOUNTERS:
        load_facts(load, src)
    elif spec is BRIDGE_DIAGNOSES:
        load_diagnosis_bridge(load, src["encounter_diagnoses"])
    elif spec is BRIDGE_PROCEDURES:
        load_procedure_bridge(load, src["encounter_procedures"])
    else:
        load_dimension(load, src, spec)


def stage_tables(
    load: LoadTransaction, src: Tables, tables: Iterable[TableSpec] = STAR_TABLES
) -> None:
    """Write `tables` in an open transaction: dimensions, then providers, the fact, and the bridges.

    `tables` must be in dependency order. Each table starts as soon as its parents are written.
    Changes already ingested from the change feeds override the matching rows in `src`.
    """
    src = apply_stored_changes(load.star, src)

    def load_after_parents(parent_futures: list[Future], spec: TableSpec) -> None:
        for parent_future in parent_futures:
            parent_future.result()
        _load_table(load, src, spec)

    futures: dict[str, Future] = {}
    with background_jobs(load.spark) as submit:
        for spec in tables:
            parent_futures = [
                futures[name] for name in _parents(spec) if name in futures
            ]
            futures[spec.name] = submit(load_after_parents, parent_futures, spec)
    for future in futures.values():
        future.result()


def run_full_load(
    warehouse: Warehouse,
    src: Tables,
    tables: Iterable[TableSpec] = STAR_TABLES,
    *,
    extracted_at: datetime | None = None,
    rules: BusinessRules | None = None,
) -> StarSchema:
    """Load, validate and publish `tables` and their parents. Safe to rerun after any interruption.

    The next incremental refresh resumes from `extracted_at`, which defaults to the current UTC time.
    """
    tables = with_parents(tables)
    with warehouse.load("full_load", rules) as load:
        return _load_and_publish(load, src, tables, extracted_at)


def ensure_warehouse_loaded(
    spark: SparkSession,
    src: Tables,
    location: str | None,
    *tables: TableSpec,
    extracted_at: datetime | None = None,
) -> Warehouse:
    """Return the warehouse at `location`, or a temporary one, after loading any missing `tables`."""
    warehouse = Warehouse(spark, location)
    existing = warehouse.star()
    if missing := [spec for spec in with_parents(tables) if spec.name not in existing]:
        with warehouse.load("first_load") as load:
            _load_and_publish(load, src, missing, extracted_at)
    return warehouse


def _load_and_publish(
    load: LoadTransaction,
    src: Tables,
    tables: list[TableSpec],
    extracted_at: datetime | None,
) -> StarSchema:
    # A reload leaves existing bridge rows unchanged, so only an initial load is guaranteed to match
    # the source.
    is_initial_load = not any(spec.name in load.star for spec in STAR_TABLES)
    # Capture the id before reading, so files that arrive during the load count as a new delivery.
    delivery_id = get_delivery_id(src) if is_initial_load else None
    stage_tables(load, src, tables)
    high_water_mark = (
        (extracted_at or load.stamp) if FACT_ENCOUNTERS in tables else None
    )
    return load.publish(loaded_through=high_water_mark, delivery=delivery_id)


def create_warehouse(
    warehouse: Warehouse, rules: BusinessRules | None = None
) -> StarSchema:
    """Publish all eleven tables with only their seed rows, ready for batch and streaming loads."""
    empty_sources = {
        spec.name: inline_rows(warehouse.spark, spec.fields, []) for spec in EXTRACTS
    }
    with warehouse.load("create", rules) as load:
        stage_tables(
            load,
            empty_sources,
            [spec for spec in STAR_TABLES if spec.name not in load.star],
        )
        return load.publish()
