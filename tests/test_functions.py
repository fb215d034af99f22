"""Test column expressions on edge cases where they differ from similar Spark built-ins."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, struct

from tests.hospitals import at, day
from tests.support import row_multiset, table
from wardstar.functions import dates
from wardstar.functions.draws import RowRandomGenerator
from wardstar.functions.numbers import sum_money, percent
from wardstar.functions.text import full_name, matching_condition_names
from wardstar.model.rules import BusinessRules, is_payable


def evaluate(spark, expression, schema, *values):
    return table(spark, schema, [values]).select(expression).first()[0]


@pytest.mark.parametrize(
    ("born", "seen", "years"),
    [
        ("2000-02-29", "2023-02-28 23:59", 22),
        ("2000-02-29", "2023-03-01 00:00", 23),
        ("2000-02-29", "2024-02-29 00:00", 24),
        ("2025-06-01", "2025-01-01 00:00", 0),
        ("2026-01-01", "2025-01-01 00:00", -1),
        ("2026-01-01", "2025-01-01 00:01", 0),
    ],
)
def test_completed_years(spark, born, seen, years):
    age = dates.completed_years(col("born"), col("seen"))
    assert (
        evaluate(spark, age, "born date, seen timestamp_ntz", day(born), at(seen))
        == years
    )


@pytest.mark.parametrize(
    ("length", "hours", "days"),
    [
        (timedelta(seconds=18), "0.01", 0),
        (timedelta(seconds=18, microseconds=-1), "0.00", 0),
        (timedelta(seconds=-18), "-0.01", 0),
        (timedelta(days=1), "24.00", 1),
        (timedelta(days=31, microseconds=-1), "744.00", 30),
    ],
)
def test_elapsed_time_starting_in_dst_gap(spark, length, hours, days):
    start, end = col("start"), col("end")
    elapsed = struct(dates.elapsed_hours(start, end), dates.elapsed_days(start, end))
    start_ts = at("2024-03-10 02:30")
    schema = "start timestamp_ntz, end timestamp_ntz"
    result = evaluate(spark, elapsed, schema, start_ts, start_ts + length)
    assert tuple(result) == (Decimal(hours), days)


@pytest.mark.parametrize(
    ("moment", "midnight"),
    [("2024-05-01 00:00", "2024-05-01"), ("2024-05-01 00:00:00.000001", "2024-05-02")],
)
def test_ceil_to_day_rounds_up_unless_exactly_midnight(spark, moment, midnight):
    actual = evaluate(spark, dates.ceil_to_day(col("t")), "t timestamp_ntz", at(moment))
    assert actual == day(midnight)


@pytest.mark.parametrize(("key", "month"), [(20241231, day("2024-12-01")), (-1, None)])
def test_month_from_date_key(spark, key, month):
    assert evaluate(spark, dates.month_from_date_key("key"), "key int", key) == month


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 800, Decimal("0.13")),
        (201, 20000, Decimal("1.01")),
        (3, 3, 100),
        (0, 0, None),
    ],
)
def test_percent_rounds_half_up(spark, part, whole, expected):
    percentage = percent(col("part"), col("whole"))
    assert (
        evaluate(spark, percentage, "part bigint, whole bigint", part, whole)
        == expected
    )


def test_sum_money_returns_zero_for_all_null_input(spark):
    assert evaluate(spark, sum_money("amount"), "amount decimal(12,2)", None) == 0


def test_full_name_is_null_when_last_name_is_null(spark):
    schema = "first_name string, last_name string"
    assert evaluate(spark, full_name(), schema, "Ann", None) is None
    assert evaluate(spark, full_name(), schema, "Ann", "") == "Ann "


def test_matching_condition_names_skips_false_and_null(spark):
    names = matching_condition_names(
        {"low": expr("x < 5"), "high": expr("x > 5"), "odd": expr("y > 0")}
    )
    assert evaluate(spark, names, "x int, y int", 1, None) == ["low"]


def test_is_payable_excludes_only_exact_denied_and_null_statuses(spark):
    statuses = [
        ("Paid",),
        ("Pending",),
        ("Denied",),
        ("denied",),
        ("Denied ",),
        (None,),
    ]
    payable_df = table(spark, "claim_status string", statuses).filter(is_payable())
    assert row_multiset(payable_df) == row_multiset(
        [("Paid",), ("Pending",), ("denied",), ("Denied ",)]
    )


@pytest.mark.parametrize(
    "wrong", [{"readmission_days": 0}, {"calendar_end": day("2000-01-01")}]
)
def test_invalid_business_rules_are_rejected(wrong):
    with pytest.raises(ValueError):
        BusinessRules(**wrong)


def test_random_values_depend_on_seed_and_label_but_not_on_partitioning(spark):
    def generate_values(seed, label, num_partitions):
        df = spark.range(200, numPartitions=num_partitions)
        return row_multiset(
            df.select("id", RowRandomGenerator(seed, "id").integer(label, 3, 6))
        )

    assert generate_values(1, "a", 1) == generate_values(1, "a", 7)
    assert (
        generate_values(2, "a", 1)
        != generate_values(1, "a", 1)
        != generate_values(1, "b", 1)
    )
    assert {value for _, value in generate_values(1, "a", 1)} == {3, 4, 5, 6}
