"""Load the bridge tables that link facts to diagnoses and procedures.

A visit with an unknown patient is still valid, but a row with no matching visit or no entry in the
code dimension is meaningless. Such rows are dropped instead of being mapped to an Unknown member.
"""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardstar.model.spec import Tables, TableSpec
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    FACT_ENCOUNTERS,
    REJECTED_PROCEDURES,
    SOURCE_BY_TABLE,
)
from wardstar.operators.constraints import find_invalid_rows
from wardstar.operators.joins import broadcast_if_small, is_small, union_by_name
from wardstar.operators.pruning import KeySet
from wardstar.operators.skew import repartition_for_grouping
from wardstar.runtime.session import run_concurrently
from wardstar.warehouse.facts import calendar_key
from wardstar.warehouse.load import LoadTransaction
from wardstar.warehouse.star import StarSchema


def _with_code_key(df: DataFrame, star: StarSchema, code_dim: TableSpec) -> DataFrame:
    code_keys = (
        star[code_dim.name]
        .filter("NOT is_placeholder")
        .select(*code_dim.key, code_dim.id_column)
    )
    return df.join(broadcast_if_small(code_keys), list(code_dim.key))


def _with_fact_key(df: DataFrame, star: StarSchema) -> DataFrame:
    fact_keys = star.facts("encounter_id", "encounter_sk")
    # The fact table compresses well, so Spark greatly underestimates the size of these two columns.
    both_large = not (is_small(fact_keys) or is_small(df))
    return df.join(fact_keys.hint("merge") if both_large else fact_keys, "encounter_id")


def diagnosis_links(diagnoses: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per fact and diagnosis.

    Duplicates are data entry errors; the lowest sequence number is kept.
    """
    # Repartition by encounter so deduplication and the fact join share a single shuffle.
    partitioned = repartition_for_grouping(
        diagnoses.filter("encounter_id IS NOT NULL"), "encounter_id"
    )
    keyed_diagnoses = _with_code_key(partitioned, star, DIM_DIAGNOSIS)
    deduplicated = keyed_diagnoses.groupBy("encounter_id", "diagnosis_key").agg(
        F.min("diagnosis_sequence").alias("diagnosis_sequence"),
        expr("bool_or(diagnosis_sequence = 1) AS ever_primary"),
    )
    return _with_fact_key(deduplicated, star)


def procedure_links(procedures: DataFrame, star: StarSchema) -> DataFrame:
    """Return one row per procedure performed.

    Repeated procedures are not deduplicated: two X-rays in one visit are separate events.
    """
    valid_procedures = procedures.filter(~star.rules.outside_calendar("procedure_date"))
    links = _with_fact_key(_with_code_key(valid_procedures, star, DIM_PROCEDURE), star)
    return links.withColumn("procedure_date_key", calendar_key("procedure_date"))


def load_diagnosis_bridge(load: LoadTransaction, diagnoses: DataFrame) -> None:
    """Insert the encounter-diagnosis pairs that are missing from the bridge table."""
    load.insert_missing(BRIDGE_DIAGNOSES, diagnosis_links(diagnoses, load.star))


def quarantine_procedures(
    load: LoadTransaction, procedures: DataFrame, *, is_batch: bool = False
) -> None:
    """Quarantine procedures dated outside the calendar, and release those since corrected."""
    rejected = [find_invalid_rows(procedures, load.rules.procedure_faults())]
    if is_batch and (existing := load.star.get(REJECTED_PROCEDURES.name)) is not None:
        rejected.append(
            existing.join(procedures, list(REJECTED_PROCEDURES.key), "left_anti")
        )
    load.replace(REJECTED_PROCEDURES, union_by_name(rejected))


def load_procedure_bridge(
    load: LoadTransaction, procedures: DataFrame, *, is_batch: bool = False
) -> None:
    """Insert missing bridge rows and quarantine procedures dated outside the calendar.

    Set `is_batch` if `procedures` is a subset of the source and small relative to the bridge table.
    """
    if is_batch:
        procedures = load.stage(procedures)
    links = procedure_links(procedures, load.star)
    run_concurrently(
        load.spark,
        [
            lambda: load.insert_missing(BRIDGE_PROCEDURES, links, is_batch=is_batch),
            lambda: quarantine_procedures(load, procedures, is_batch=is_batch),
        ],
    )


def _sync_bridge(
    load: LoadTransaction, bridge: TableSpec, links: DataFrame, facts: KeySet | None
) -> None:
    links = load.stage(links)
    load.upsert(bridge, links, is_batch=facts is not None)
    existing = load.star[bridge.name]
    join_keys = list(bridge.key)
    affected_rows = (
        existing if facts is None else facts.select(existing, "encounter_sk")
    )
    stale_keys = affected_rows.select(*join_keys).join(links, join_keys, "left_anti")
    # Sources never delete rows, so a link only becomes stale when its source row is updated.
    if not stale_keys.isEmpty():
        load.replace(
            bridge, existing.join(load.stage(stale_keys), join_keys, "left_anti")
        )


def sync_bridges(
    load: LoadTransaction, child_tables: Tables, encounter_ids: KeySet | None = None
) -> None:
    """Sync the existing bridge tables to exactly match `child_tables`, preserving surrogate keys.

    `child_tables` must contain all diagnoses and procedures for `encounter_ids`, or for every
    encounter if `encounter_ids` is None.
    """
    link_builders = {
        BRIDGE_DIAGNOSES: diagnosis_links,
        BRIDGE_PROCEDURES: procedure_links,
    }
    if not (
        bridges := [bridge for bridge in link_builders if bridge.name in load.star]
    ):
        return
    star, facts = load.star, None
    if encounter_ids is not None:
        fact_keys = star.rows_of(FACT_ENCOUNTERS, encounter_ids).select(
            "encounter_id", "encounter_sk"
        )
        fact_keys = load.stage(fact_keys)
        star = StarSchema(ChainMap({FACT_ENCOUNTERS.name: fact_keys}, star), load.rules)
        facts = KeySet.of(fact_keys, "encounter_sk")
    elif BRIDGE_PROCEDURES in bridges:
        quarantine_procedures(load, child_tables["encounter_procedures"])
    links = {
        bridge: link_builders[bridge](child_tables[SOURCE_BY_TABLE[bridge.name]], star)
        for bridge in bridges
    }
    run_concurrently(
        load.spark,
        (partial(_sync_bridge, load, *item, facts) for item in links.items()),
    )
