"""Tests that synthetic tables are valid, reproducible and follow the expected distributions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.hospitals import at, sample_hospital
from tests.support import SPECS, row_multiset, settings, table
from wardstar.model.source_tables import EXTRACTS
from wardstar.operators.constraints import count_violations
from wardstar.operators.timeline import MIN_SLICE_ROWS_SETTING
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import TableStore
from wardstar.sources.synthetic import (
    SyntheticRowsExist,
    generate_volume_tables,
    write_synthetic_tables,
)

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return TableStore(spark, str(tmp_path_factory.mktemp("volume")))


@pytest.fixture(scope="module")
def visits(spark, data_dir, store):
    return generate_volume_tables(
        spark, str(data_dir / "sf0.01"), store.location.uri
    ).collect()


@pytest.fixture(scope="module")
def made(store, visits):
    return store.latest()


def assert_shares(values, expected_shares):
    counts = Counter(values)
    total = counts.total()
    assert counts.keys() == expected_shares.keys()
    for value, share in expected_shares.items():
        assert abs(counts[value] - total * share) <= 5 * math.sqrt(
            total * share * (1 - share)
        )


def test_encounter_ids_and_values_are_in_range(spark, data_dir, visits):
    count = Extracts(spark, data_dir / "sf0.01")["encounters"].count()
    assert sorted(visit.encounter_id for visit in visits) == list(
        range(10000, 10000 + count)
    )
    bounds_by_type = {
        "Outpatient": (0.5, 2.5, 150, 600),
        "ER": (2, 12, 800, 3000),
        "Inpatient": (24, 240, 6000, 40000),
    }
    for visit in visits:
        min_hours, max_hours, min_amount, max_amount = bounds_by_type[
            visit.encounter_type
        ]
        assert 2000 <= visit.patient_id < 2000 + math.ceil(count / 10)
        assert (
            at("2024-01-01")
            <= visit.encounter_date
            < at("2024-01-01") + timedelta(days=730)
        )
        hours = (visit.discharge_date - visit.encounter_date) / timedelta(hours=1)
        assert min_hours <= hours <= max_hours
        if (claimed := visit.claim_amount) is not None:
            assert min_amount <= claimed <= max_amount
            assert (
                claimed * 55 / 100 - CENT
                <= visit.allowed_amount
                <= claimed * 90 / 100 + CENT
            )


def test_encounters_match_expected_distributions(visits):
    count_shares = (1 / 6, 2 / 6, 2 / 6, 1 / 6)
    expected_shares = {
        "encounter_type": {"Outpatient": 0.70, "ER": 0.18, "Inpatient": 0.12},
        "provider_id": dict.fromkeys(range(201, 261), 1 / 60),
        "diagnosis_count": dict(enumerate(count_shares, start=1)),
        "procedure_count": dict(enumerate(count_shares)),
        "claim_status": {
            None: 0.12,
            "Paid": 0.704,
            "Pending": 0.1056,
            "Denied": 0.0704,
        },
    }
    for column, shares in expected_shares.items():
        assert_shares((visit[column] for visit in visits), shares)
    in_home_dept = (
        visit.department_id == 1 + (visit.provider_id - 200) % 12 for visit in visits
    )
    assert_shares(in_home_dept, {True: 0.9083, False: 0.0917})


@pytest.mark.parametrize("spec", EXTRACTS, ids=lambda spec: spec.name)
def test_tables_have_no_constraint_violations(made, spec):
    assert count_violations(made[spec.name], spec, made).collect() == []


def test_lookup_table_row_counts(made):
    assert [made[spec.name].count() for spec in EXTRACTS[:5]] == [8, 12, 63, 60, 40]


@pytest.mark.parametrize(
    "name", ["encounter_diagnoses", "encounter_procedures", "billing"]
)
def test_child_tables_have_consecutive_ids_and_no_duplicates(made, name):
    rows = sorted(made[name].collect())
    assert [row[0] for row in rows] == list(range(rows[0][0], rows[0][0] + len(rows)))
    assert len({row[1:3] for row in rows}) == len(rows)


def test_procedure_and_claim_dates_are_relative_to_admission(made):
    def get_day_lags(name, column):
        joined = made[name].join(made["encounters"], "encounter_id")
        return {
            lag
            for (lag,) in row_multiset(
                joined.selectExpr(f"datediff({column}, encounter_date)")
            )
        }

    assert get_day_lags("encounter_procedures", "procedure_date") == {0}
    assert get_day_lags("billing", "claim_date") == set(range(1, 22))


def test_zero_encounters_populates_only_lookup_tables(spark):
    tables = write_synthetic_tables(TableStore(spark), 0)
    assert [tables[spec.name].isEmpty() for spec in EXTRACTS] == [False] * 5 + [
        True
    ] * 5


def test_raises_if_synthetic_rows_already_exist(store, made):
    with pytest.raises(SyntheticRowsExist):
        write_synthetic_tables(store, 10)
    assert store.latest().version == made.version


def test_output_is_partition_independent_and_preserves_existing_rows(
    spark, tmp_path, made, visits
):
    other_store = TableStore(spark, str(tmp_path))
    sample = sample_hospital()
    for name in ("specialties", "billing"):
        other_store.save(name, table(spark, SPECS[name].schema, sample[name]))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, MIN_SLICE_ROWS_SETTING: 500}
    ):
        regenerated = write_synthetic_tables(other_store, len(visits))
    assert row_multiset(regenerated["encounter_diagnoses"]) == row_multiset(
        made["encounter_diagnoses"]
    )
    assert row_multiset(regenerated["billing"]) == row_multiset(
        made["billing"]
    ) + row_multiset(sample["billing"])
    assert regenerated["specialties"].count() == 8
    assert row_multiset(sample["specialties"]) <= row_multiset(
        regenerated["specialties"]
    )
