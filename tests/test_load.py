"""Full load tests: hand-computed results, edge cases, reruns and validation failures."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.hospitals import at, day, sample_hospital
from tests.support import row_multiset, index_by_first_column, write_extracts
from wardstar.model.rules import BusinessRules
from wardstar.model.star_tables import DIM_PROVIDER, FACT_ENCOUNTERS, STAR_TABLES
from wardstar.operators.constraints import ConstraintViolation
from wardstar.plans.strict_load import strict_load_gate
from wardstar.plans.table_loads import load_dim_provider, rejected_rows
from wardstar.sources.extracts import Extracts
from wardstar.warehouse import build
from wardstar.warehouse.build import create_warehouse, run_full_load
from wardstar.warehouse.drill_back import facts_by_source_id
from wardstar.warehouse.load import Warehouse

DISCHARGE = at("2024-03-01 12:00")
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

# One inpatient stay per case. Each value holds the start offsets of the patient's other encounters
# relative to discharge, the expected readmission flag and the expected days to the next encounter.
RETURN_CASES = {
    "only at discharge": ([0 * DAY], False, None),
    "a second later": ([SECOND], True, 0),
    "exactly thirty days": ([30 * DAY], True, 30),
    "a second too late": ([30 * DAY + SECOND], False, 30),
    "behind a visit during the stay": ([-SECOND, 5 * DAY], True, 5),
    "two returns": ([9 * DAY, 3 * DAY], True, 3),
    "a year later": ([365 * DAY], False, 365),
}


@pytest.fixture(scope="module")
def edge_cases(spark, tmp_path_factory):
    tables = sample_hospital()
    encounters = tables["encounters"]
    for case_id, (offsets, _, _) in enumerate(RETURN_CASES.values(), start=100):
        encounters.append(
            (case_id, case_id, 11, "Inpatient", DISCHARGE - DAY, DISCHARGE, 1)
        )
        encounters += [
            (case_id * 10 + i, case_id, 12, "Outpatient", DISCHARGE + offset, None, 1)
            for i, offset in enumerate(offsets)
        ]
    encounters += [
        (200, 200, 11, "Inpatient", DISCHARGE + DAY, DISCHARGE, 1),
        (201, None, None, "Inpatient", DISCHARGE - DAY, DISCHARGE, 99),
        (202, None, 99, "Telehealth", DISCHARGE + DAY, None, None),
        (203, 203, 11, "Inpatient", DISCHARGE - DAY, DISCHARGE, 1),
        (204, 203, 11, None, DISCHARGE + DAY, at("2099-01-01"), 1),
    ]
    tables["encounter_diagnoses"] += [(57, 4, 31, None), (58, 4, 99, 2), (59, 4, -1, 3)]
    tables["encounter_procedures"] += [
        (65, 3, 41, None),
        (66, 3, 41, day("2042-01-01")),
    ]
    tables["billing"] += [
        (allowed, 4, None, Decimal(allowed), None, status)
        for status, allowed in {
            "Paid": 100,
            "Pending": 50,
            "Denied": 70,
            None: 30,
        }.items()
    ]
    src = Extracts(spark, write_extracts(tmp_path_factory.mktemp("edges"), tables))
    return run_full_load(Warehouse(spark), src)


@pytest.fixture(scope="module")
def edge_facts(edge_cases):
    return {
        fact.encounter_id: fact for fact in facts_by_source_id(edge_cases).collect()
    }


def test_sample_facts(sample):
    facts_df = sample.warehouse.star().facts(
        "encounter_id",
        "admit_date_key",
        "discharge_date_key",
        "diagnosis_count",
        "procedure_count",
        "claim_count",
        "total_allowed_amount",
        "length_of_stay_hours",
        "age_at_encounter",
        "is_readmit_30d",
        "days_to_next_encounter",
    )
    assert row_multiset(facts_df) == row_multiset(
        [
            (1, 20240510, 20240510, 2, 2, 1, 280, Decimal("1.50"), 69, False, 23),
            (2, 20240602, 20240606, 2, 1, 1, 10000, Decimal("91.00"), 69, True, 13),
            (3, 20240515, 20240515, 1, 1, 0, 0, Decimal("1.25"), 61, False, None),
            (4, 20240612, 20240613, 1, 0, 0, 0, Decimal("6.75"), 75, False, None),
            (5, 20240620, 20240620, 0, 0, 0, 0, Decimal("2.00"), 69, False, None),
        ]
    )


def test_calendar_uses_iso_weeks_and_full_names(sample):
    dates_by_key = index_by_first_column(sample.warehouse.star()["dim_date"])
    assert len(dates_by_key) == 1827
    assert dates_by_key[20230101][2:] == (
        2023,
        1,
        1,
        "January",
        "2023-01",
        1,
        7,
        "Sunday",
        52,
        True,
    )
    assert dates_by_key[20241230][2:] == (
        2024,
        4,
        12,
        "December",
        "2024-12",
        30,
        1,
        "Monday",
        1,
        False,
    )
    assert dates_by_key[-1][1:3] == (day("1900-01-01"), 1900)


@pytest.mark.parametrize(("stay", "case"), list(enumerate(RETURN_CASES, start=100)))
def test_readmission_flag_and_days_to_next_encounter(edge_facts, stay, case):
    fact = edge_facts[stay]
    assert (fact.is_readmit_30d, fact.days_to_next_encounter) == RETURN_CASES[case][1:]


def test_negative_length_stay_is_not_its_own_readmission(edge_facts):
    assert (edge_facts[200].length_of_stay_hours, edge_facts[200].is_readmit_30d) == (
        -24,
        False,
    )


def test_failed_lookups_use_unknown_member_without_flagging_readmission(edge_facts):
    for fact in (edge_facts[201], edge_facts[202]):
        assert {
            fact.patient_id,
            fact.provider_id,
            fact.specialty_id,
            fact.department_id,
        } == {-1}
        assert fact.age_at_encounter is None and not fact.is_readmit_30d
    assert (edge_facts[202].encounter_type, edge_facts[202].discharge_date_key) == (
        "Unknown",
        -1,
    )


def test_rejected_encounter_still_counts_as_readmission(edge_cases, edge_facts):
    assert 204 not in edge_facts and edge_facts[203].is_readmit_30d
    assert row_multiset(rejected_rows(edge_cases)) == row_multiset(
        [
            ("encounters", 204, "type_not_null"),
            ("encounters", 204, "discharge_date_in_calendar"),
            ("encounter_procedures", 66, "procedure_date_in_calendar"),
        ]
    )


def test_multiple_diagnoses_do_not_inflate_claim_totals(edge_facts):
    fact = edge_facts[4]
    assert (fact.diagnosis_count, fact.filed_claim_count, fact.claim_count) == (4, 4, 2)
    assert (fact.total_claim_amount, fact.total_allowed_amount) == (0, 150)


def test_bridges_deduplicate_diagnoses_but_not_procedures(edge_cases, edge_facts):
    def get_bridge_rows(table_name, encounter_id, column):
        encounter_sk = edge_facts[encounter_id].encounter_sk
        return (
            edge_cases[table_name]
            .filter(f"encounter_sk = {encounter_sk}")
            .select(column)
        )

    assert row_multiset(
        get_bridge_rows("bridge_encounter_diagnoses", 4, "is_primary")
    ) == row_multiset([(True,)])
    dates_df = get_bridge_rows("bridge_encounter_procedures", 3, "procedure_date_key")
    assert row_multiset(dates_df) == row_multiset([(20240515,), (-1,)])


def test_source_row_can_overwrite_unknown_member(spark, tmp_path):
    tables = sample_hospital()
    tables["providers"].append((-1, "Any", "Locum", "MD", 2, None))
    providers = index_by_first_column(
        load_dim_provider(spark, write_extracts(tmp_path, tables))
    )
    assert tuple(providers[-1]) == (
        -1,
        -1,
        "Any Locum",
        "MD",
        2,
        "General",
        -1,
        "Unknown",
    )


def test_reload_applies_changes_and_preserves_surrogate_keys(spark, sample, tmp_path):
    warehouse = sample.copy_to(tmp_path).warehouse
    before = index_by_first_column(warehouse.star()[FACT_ENCOUNTERS.name])
    tables = sample_hospital()
    tables["specialties"][0] = (1, "Cardiac", None)
    tables["encounters"][4] = (5, 22, 13, "ER", at("2024-06-20 08:00"), None, 3)
    tables["encounters"][0] = (0, 23, 12, "ER", at("2030-01-01"), None, 3)
    src = Extracts(spark, write_extracts(tmp_path, tables))
    star = run_full_load(
        warehouse, src, rules=BusinessRules(calendar_end=day("2030-12-31"))
    )

    after = index_by_first_column(star[FACT_ENCOUNTERS.name])
    assert all(
        after[key].encounter_id == fact.encounter_id for key, fact in before.items()
    )
    assert after[max(after)].admit_date_key == 20300101
    assert not any(fact.is_readmit_30d for fact in after.values())
    assert (
        star[DIM_PROVIDER.name].filter("provider_id = 11").first().specialty_name
        == "Cardiac"
    )
    assert warehouse.star().rules.calendar_end == day("2030-12-31")


def test_failed_load_publishes_nothing_and_can_be_restarted(spark, sample, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    warehouse = Warehouse(spark)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(build, "load_procedure_bridge", raise_os_error)
        run_full_load(warehouse, sample.src)
    assert not warehouse.star()
    restarted = run_full_load(warehouse, sample.src)
    uninterrupted = sample.warehouse.star()
    for name in (spec.name for spec in STAR_TABLES):
        assert row_multiset(restarted[name].drop("load_ts")) == row_multiset(
            uninterrupted[name].drop("load_ts")
        )


def test_foreign_key_violation_fails_initial_load_without_location(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("wardstar.warehouse.facts.calendar_key", lambda column: lit(7))
    with pytest.raises(ConstraintViolation, match="admit_date_key_listed: 5 rows"):
        build.ensure_warehouse_loaded(spark, sample.src, None, FACT_ENCOUNTERS)


def test_strict_load_publishes_valid_sources_and_rejects_invalid_sources(
    spark, sample, tmp_path
):
    location = str(tmp_path / "warehouse")
    checks_df = strict_load_gate(spark, sample.source_dir, location)
    assert all(row.published for row in checks_df.collect())
    tables = sample_hospital()
    tables["encounters"] += [
        (6, 21, 11, "ER", None, None, 1),
        (7, 21, 11, None, None, None, 1),
    ]
    results_by_rule = index_by_first_column(
        strict_load_gate(spark, write_extracts(tmp_path, tables), location)
    )
    assert tuple(results_by_rule["type_not_null"]) == ("type_not_null", 1, 7, False)
    assert Warehouse(spark, location).star()[FACT_ENCOUNTERS.name].count() == 5


def test_new_warehouse_has_declared_schemas_and_only_seed_rows(spark):
    warehouse = Warehouse(spark)
    star = create_warehouse(
        warehouse, BusinessRules(day("2024-01-01"), day("2024-01-31"))
    )
    assert [star[spec.name].count() for spec in STAR_TABLES] == [
        32,
        1,
        1,
        1,
        4,
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    for spec in STAR_TABLES:
        assert star[spec.name].dtypes == [
            (field.name, field.type) for field in spec.fields
        ]
    with pytest.raises(LookupError):
        warehouse.loaded_through()
