"""Build the encounter fact table: one row per encounter, with dimension keys and measures.

Each step adds one group of columns. A refresh reruns the steps whose inputs changed, and a report
on the source tables runs only the steps needed for the columns it reads.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from wardstar.functions.dates import (
    completed_years,
    date_key,
    elapsed_hours,
    elapsed_days,
)
from wardstar.model.rules import INPATIENT, UNKNOWN_KEY, BusinessRules, is_payable
from wardstar.model.spec import Tables
from wardstar.model.star_tables import (
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROVIDER,
    FACT_ENCOUNTERS,
    PATIENT_VISITS,
    REJECTED_ENCOUNTERS,
)
from wardstar.operators.asof import asof_next, asof_next_within
from wardstar.operators.constraints import find_invalid_rows
from wardstar.operators.joins import look_up, union_by_name
from wardstar.operators.keys import assign_surrogate_keys
from wardstar.operators.pruning import KeySet
from wardstar.operators.skew import repartition_for_grouping, co_partition
from wardstar.runtime.session import run_concurrently
from wardstar.warehouse.load import LoadTransaction
from wardstar.warehouse.star import StarSchema

READMISSION_COLUMNS = frozenset(
    {"next_encounter_date", "days_to_next_encounter", "is_readmit_30d"}
)
PATIENT_COLUMNS = frozenset({"patient_key", "age_at_encounter", "age_band"})
PROVIDER_COLUMNS = frozenset({"provider_key", "specialty_key", "home_department_key"})
CLAIM_MEASURES = (
    "filed_claim_count",
    "claim_count",
    "total_claim_amount",
    "total_allowed_amount",
)
CHILD_MEASURES = ("diagnosis_count", "procedure_count", *CLAIM_MEASURES)
CHILD_TABLES = ("encounter_diagnoses", "encounter_procedures", "billing")

AGE_BAND_YEARS = 10


def calendar_key(column: str) -> Column:
    """Return the date dimension key for a date or timestamp, or the Unknown key for null."""
    return coalesce(date_key(column), lit(UNKNOWN_KEY))


def with_stay_columns(facts: DataFrame) -> DataFrame:
    """Add the admission and discharge date keys and the length of stay."""
    return facts.withColumns(
        {
            "admit_date_key": calendar_key("encounter_date"),
            "discharge_date_key": calendar_key("discharge_date"),
            "length_of_stay_hours": elapsed_hours(
                col("encounter_date"), col("discharge_date")
            ),
        }
    )


def with_next_start(
    facts: DataFrame,
    encounters: DataFrame,
    output_col: str,
    *,
    facts_are_visits: bool = True,
) -> DataFrame:
    """Add `output_col`, the start time of the patient's first other encounter after discharge.

    Patients are matched by source id because all unknown patients share one surrogate key.
    """
    return asof_next(
        facts,
        encounters.withColumnRenamed("patient_id", "source_patient_id"),
        by="source_patient_id",
        row_id="encounter_id",
        after="discharge_date",
        time="encounter_date",
        value=col("encounter_date"),
        name=output_col,
        probes_are_events=facts_are_visits,
    )


def parts_with_next_start(encounters: DataFrame, output_col: str) -> list[DataFrame]:
    """Add `output_col` as in `with_next_start`, returning the splits from `asof_next_within`.

    `encounters` must contain every encounter of the patients it covers.
    """
    return asof_next_within(
        encounters.withColumnRenamed("patient_id", "source_patient_id"),
        by="source_patient_id",
        row_id="encounter_id",
        after="discharge_date",
        time="encounter_date",
        name=output_col,
    )


def with_readmission_measures(facts: DataFrame, rules: BusinessRules) -> DataFrame:
    """Derive the days to the next encounter and the readmission flag from `next_encounter_date`.

    The flag compares timestamps, so a gap of 30 days and one hour counts as 30 whole days but is
    not a readmission.
    """
    next_start = col("next_encounter_date")
    return facts.withColumns(
        {
            "days_to_next_encounter": elapsed_days(col("discharge_date"), next_start),
            "is_readmit_30d": col("is_inpatient") & rules.is_return(next_start),
        }
    )


def with_patient(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient key, age and age band. Age is as of the encounter so it does not drift."""
    patients = patients.withColumnRenamed("patient_id", "source_patient_id")
    defaults = {"patient_key": UNKNOWN_KEY, "date_of_birth": None}
    age = completed_years(col("date_of_birth"), col("encounter_date"))
    age_band_sql = f"age_at_encounter - age_at_encounter % {AGE_BAND_YEARS}"
    return (
        look_up(facts, patients, "source_patient_id", defaults)
        .withColumn("age_at_encounter", age)
        .withColumn(
            "age_band",
            F.expr(f"if(date_of_birth <= encounter_date, {age_band_sql}, -1)"),
        )
        .drop("date_of_birth")
    )


def with_provider(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider, specialty and home department keys from the provider dimension."""
    providers = providers.withColumnRenamed("department_key", "home_department_key")
    defaults = dict.fromkeys(sorted(PROVIDER_COLUMNS), UNKNOWN_KEY)
    return look_up(facts, providers, "provider_id", defaults)


def _child_aggregates() -> dict[str, dict[str, Column]]:
    payable = is_payable()
    return {
        "encounter_diagnoses": {"diagnosis_count": count("*")},
        "encounter_procedures": {"procedure_count": count("*")},
        "billing": {
            "filed_claim_count": count("*"),
            "claim_count": count_if(payable),
            "total_claim_amount": F.sum(when(payable, col("claim_amount"))),
            "total_allowed_amount": F.sum(when(payable, col("allowed_amount"))),
        },
    }


def child_totals(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute the named aggregates per encounter id, replacing null results with 0."""
    agg_exprs = (zeroifnull(expr).alias(name) for name, expr in aggregates.items())
    return df.groupBy("encounter_id").agg(*agg_exprs)


def claim_totals(claims: DataFrame) -> DataFrame:
    """Compute the `CLAIM_MEASURES` per encounter id."""
    return child_totals(
        repartition_for_grouping(claims, "encounter_id"), _child_aggregates()["billing"]
    )


def with_child_totals(
    facts: DataFrame, sources: Tables, measures: Collection[str]
) -> DataFrame:
    """Add or replace additive child measures, using 0 for encounters with no child rows.

    Each child table is aggregated before the join to avoid fan-out. Joining first would duplicate
    every claim once per diagnosis.
    """
    facts = facts.drop(*measures)
    aggs_by_table = {
        table: selected_aggs
        for table, aggregates in _child_aggregates().items()
        if (
            selected_aggs := {
                name: expr for name, expr in aggregates.items() if name in measures
            }
        )
    }
    if not aggs_by_table:
        return facts
    child_dfs = [
        sources[table].filter("encounter_id IS NOT NULL") for table in aggs_by_table
    ]
    for df, selected_aggs in zip(
        co_partition(child_dfs, "encounter_id"), aggs_by_table.values()
    ):
        # The aggregates have as many rows as the facts, so use sort-merge joins that share one
        # sort instead of broadcasting.
        facts = facts.join(
            child_totals(df, selected_aggs).hint("merge"), "encounter_id", "left"
        )
    return facts.fillna(0, list(measures))


def stage_child_tables(
    load: LoadTransaction, sources: Tables, encounter_ids: KeySet
) -> Tables:
    """Stage the given encounters' diagnoses, procedures and claims so each source is read once."""
    child_dfs = (
        encounter_ids.select(sources[name], "encounter_id") for name in CHILD_TABLES
    )
    staged = run_concurrently(load.spark, (partial(load.stage, df) for df in child_dfs))
    return dict(zip(CHILD_TABLES, staged))


def derive_facts(
    encounters: DataFrame,
    sources: Tables,
    dims: StarSchema,
    columns: Collection[str] = tuple(FACT_ENCOUNTERS.columns),
    *,
    is_whole: bool = False,
) -> DataFrame:
    """Build fact rows for loadable `encounters`, with at least the derived columns in `columns`.

    The readmission lookup searches all of `sources["encounters"]`, including rejected rows. Set
    `is_whole` if `encounters` is that same table, to avoid shuffling it twice.
    """
    requested = set(columns)
    is_loadable = dims.rules.is_loadable()
    splits = [
        encounters.filter(is_loadable).withColumnRenamed(
            "patient_id", "source_patient_id"
        )
    ]
    if requested & READMISSION_COLUMNS and is_whole:
        encounter_splits = parts_with_next_start(encounters, "next_encounter_date")
        splits = [df.filter(is_loadable) for df in encounter_splits]
    elif requested & READMISSION_COLUMNS:
        splits = [
            with_next_start(splits[0], sources["encounters"], "next_encounter_date")
        ]
    if requested & PATIENT_COLUMNS:
        splits = [with_patient(df, dims[DIM_PATIENT.name]) for df in splits]
    facts = union_by_name(splits)
    if measures := [name for name in CHILD_MEASURES if name in requested]:
        facts = with_child_totals(facts, sources, measures)
    # Add row-level derived columns after the last shuffle.
    facts = facts.withColumn("is_inpatient", col("encounter_type") == INPATIENT)
    if requested & READMISSION_COLUMNS:
        facts = with_readmission_measures(facts, dims.rules)
    if requested & PROVIDER_COLUMNS:
        facts = with_provider(facts, dims[DIM_PROVIDER.name])
    if "department_key" in requested:
        departments = dims[DIM_DEPARTMENT.name]
        facts = look_up(
            facts, departments, "department_id", {"department_key": UNKNOWN_KEY}
        )
    if "encounter_type_key" in requested:
        types = dims[DIM_ENCOUNTER_TYPE.name].withColumnRenamed(
            "type_name", "encounter_type"
        )
        facts = look_up(
            facts, types, "encounter_type", {"encounter_type_key": UNKNOWN_KEY}
        )
    return with_stay_columns(facts)


def _store_facts(load: LoadTransaction, sources: Tables) -> None:
    spec = FACT_ENCOUNTERS
    encounters = sources["encounters"]
    facts = derive_facts(encounters, sources, load.star, is_whole=True)
    if spec.name in load.star:
        load.upsert(spec, facts)
        return
    # On the initial load every fact is new, so assign surrogate keys to the ids alone and join
    # them like another child aggregate.
    ids = encounters.filter(load.rules.is_loadable()).selectExpr(
        "bigint(encounter_id) encounter_id"
    )
    keys = assign_surrogate_keys(ids, spec.key, spec.id_column, above=lit(0))
    load.replace(spec, facts.join(keys.hint("merge"), "encounter_id", "left"))


def load_facts(load: LoadTransaction, sources: Tables) -> None:
    """Upsert a fact for each loadable encounter and quarantine the rest with rejection reasons."""
    encounters = sources["encounters"]
    rejected = find_invalid_rows(encounters, load.rules.encounter_faults())
    write_tasks = [
        lambda: _store_facts(load, sources),
        lambda: load.replace(REJECTED_ENCOUNTERS, rejected),
    ]
    if PATIENT_VISITS.name in load.star:
        write_tasks.append(lambda: load.replace(PATIENT_VISITS, encounters))
    run_concurrently(load.spark, write_tasks)
