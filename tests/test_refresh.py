"""Incremental refresh tests: update scope, failure handling and idempotency."""

from __future__ import annotations

from decimal import Decimal

import pytest
from tests.hospitals import at, day, sample_hospital
from tests.support import assert_matches_sql, row_multiset, write_extracts
from wardstar.operators.joins import union_by_name
from wardstar.plain_sql import plain_sql
from wardstar.refresh import returns, screening
from wardstar.refresh.patient_history import PATIENT_HISTORY, record_history
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import TableStore
from wardstar.warehouse.load import Warehouse

REFRESH_TIME = at("2026-01-20")


@pytest.fixture
def warehouse(sample, tmp_path):
    return sample.copy_to(tmp_path).warehouse


@pytest.fixture(scope="module")
def january(spark, tmp_path_factory):
    """Return sample extracts a month later: encounter 6 is new, 5 corrected and 4 billed late."""
    tables = sample_hospital()
    changed_at = at("2026-01-10")
    tables["encounter_changes"] = [
        (1, 6, 22, 12, "ER", at("2026-01-05"), None, 2, changed_at),
        (2, 5, 24, 13, "ER", at("2024-06-20 08:00"), None, 3, changed_at),
        (3, 6, 22, 12, None, at("2026-01-05"), None, 2, changed_at),
    ]
    tables["patient_changes"] = [
        (1, 23, "Lee", "Three", day("1948-11-08"), "X", "R3", changed_at)
    ]
    tables["billing"].append(
        (74, 4, Decimal(90), Decimal(60), day("2026-01-03"), "Paid")
    )
    tables["encounter_diagnoses"].append((57, 6, 33, 1))
    tables["encounter_procedures"].append((65, 4, 43, day("2026-01-02")))
    return Extracts(spark, write_extracts(tmp_path_factory.mktemp("january"), tables))


def collect_facts(warehouse):
    return {
        fact.encounter_id: fact
        for fact in warehouse.star()["fact_encounters"].collect()
    }


def changed_columns(before, after):
    """Return the changed column names for each modified fact row, keyed by encounter ID."""
    return {
        encounter_id: {
            name
            for name, value in fact.asDict().items()
            if after[encounter_id][name] != value
        }
        for encounter_id, fact in before.items()
        if after[encounter_id] != fact
    }


@pytest.mark.parametrize(("days", "corrected"), [(45, set()), (1000, {3})])
def test_new_encounters_update_only_facts_in_lookback_window(
    warehouse, january, days, corrected
):
    before = collect_facts(warehouse)
    returns.ingest_new_encounters(warehouse, january, days)
    after = collect_facts(warehouse)
    assert changed_columns(before, after).keys() == corrected and 6 in after
    if corrected:
        returns.ingest_new_encounters(warehouse, january, days)
        assert collect_facts(warehouse) == after


def test_change_horizon_updates_only_readmission_flag_and_persists_rule(warehouse):
    before = collect_facts(warehouse)
    returns.change_horizon(warehouse, 13)
    assert changed_columns(before, collect_facts(warehouse)) == {
        2: {"is_readmit_30d", "load_ts"}
    }
    assert warehouse.star().rules.readmission_days == 13


def test_batched_scd2_history_matches_reference_sql_and_preserves_keys(spark, awkward):
    warehouse = Warehouse(spark)
    changes_df = awkward.src["patient_changes"]
    batches = [
        changes_df.filter("change_id < 40"),
        union_by_name([awkward.src["patients"], changes_df.filter("change_id >= 40")]),
        changes_df,
    ]
    keys_by_batch = []
    for batch_df in batches:
        with warehouse.load("test") as txn:
            record_history(txn, batch_df)
            history_df = txn.publish()[PATIENT_HISTORY.name]
        keys_by_batch.append(
            {
                (row.patient_id, row.valid_from): row.patient_key
                for row in history_df.collect()
            }
        )
    reference_sql = plain_sql("wardstar.refresh", "patient_history_scd2")
    assert_matches_sql(history_df, awkward.source_dir, reference_sql)
    assert all(
        keys_by_batch[1].get(version, key) == key
        for version, key in keys_by_batch[0].items()
    )
    assert keys_by_batch[2] == keys_by_batch[1]


def test_each_change_record_is_fully_accepted_or_rejected(spark, awkward):
    changes_df = awkward.src["patient_changes"]
    result = screening.screen_patient_changes(
        TableStore(spark), awkward.src["patients"], changes_df
    )
    accepted_df = result[screening.ACCEPTED]
    rejected_df = result[screening.REJECTED].drop("broken_rules")
    assert row_multiset(accepted_df) + row_multiset(rejected_df) == row_multiset(
        changes_df.distinct()
    )
    assert not accepted_df.isEmpty() and not rejected_df.isEmpty()
