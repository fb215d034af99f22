"""Test that key constraints on large tables are checked with bounded task sizes."""

from __future__ import annotations

import pytest

from tests.large_paths import as_if_large, max_shuffle_partitions, measure_shuffle_bytes
from tests.support import row_multiset
from wardstar.model.spec import Field, TableSpec
from wardstar.operators.constraints import count_violations

TABLE_SPEC = TableSpec("things", (Field("id", "bigint", required=True),), key=("id",))


@pytest.mark.parametrize(("copies", "is_spread"), [(3, True), (10_000, False)])
def test_repartitions_by_key_unless_skewed(spark, copies, is_spread):
    df = spark.range(30_000).selectExpr(f"if(id < {copies}, 0, id) AS id")
    with as_if_large(spark, task_rows=1_000):
        violations_df = count_violations(df, TABLE_SPEC, {})
        assert (max_shuffle_partitions(violations_df) >= 25) == is_spread
        assert row_multiset(violations_df) == row_multiset([("id_unique", copies)])


def measure_violation_check(spark, df, spec, **parents):
    return measure_shuffle_bytes(
        spark, lambda: row_multiset(count_violations(df, spec, parents))
    )


def test_unique_key_check_shuffles_few_bytes_per_row(spark):
    violations, shuffle_bytes = measure_violation_check(
        spark, spark.range(200_000), TABLE_SPEC
    )
    assert not violations
    assert shuffle_bytes < 3 * 200_000


def test_composite_key_check_shuffles_few_bytes_per_row_and_counts_duplicates(spark):
    fields = (
        Field("visit", "bigint", required=True),
        Field("code", "bigint", required=True),
    )
    spec = TableSpec("links", fields, key=("visit", "code"))
    df = spark.range(200_000).selectExpr(
        "id DIV 3 AS visit", "id * 7919 % 65521 AS code"
    )
    violations, shuffle_bytes = measure_violation_check(spark, df, spec)
    assert not violations
    assert shuffle_bytes < 5 * 200_000
    extra_df = spark.createDataFrame([(0, 0), (0, 2**20)], spec.schema)
    assert measure_violation_check(spark, df.union(extra_df), spec)[0] == row_multiset(
        [("visit_code_unique", 2)]
    )


def test_foreign_key_check_shuffles_few_bytes_per_row_and_counts_orphans(spark):
    fields = (*TABLE_SPEC.fields, Field("thing", "bigint", references=TABLE_SPEC))
    child_spec = TableSpec("parts", fields, key=("id",))
    parent_df = spark.range(100_000)
    child_df = spark.range(200_000).selectExpr("id", "nullif(id DIV 2, 3) AS thing")

    def collect_violations(reference_df):
        return row_multiset(
            count_violations(
                child_df, child_spec, {"things": reference_df}, expect_none=True
            )
        )

    violations, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_violations(parent_df)
    )
    assert not violations
    assert shuffle_bytes < 3 * 400_000
    assert collect_violations(parent_df.filter("id != 5")) == row_multiset(
        [("thing_listed", 2)]
    )
