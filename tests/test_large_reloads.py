"""Test that reloading a large table shuffles little of the existing data."""

from __future__ import annotations

from tests.large_paths import as_if_large, measure_shuffle_bytes
from tests.support import row_multiset
from wardstar.model.spec import Field, TableSpec
from wardstar.operators.merge import MergeBatch

LINKS = TableSpec(
    "links",
    (Field("id", "bigint", required=True), Field("code", "bigint", required=True)),
    key=("id", "code"),
)


def test_existing_rows_are_not_shuffled(spark):
    source_df = spark.range(300_000, numPartitions=2).selectExpr(
        "id", "xxhash64(id) AS code"
    )
    with as_if_large(spark):
        missing_df = MergeBatch(
            LINKS, source_df.filter("id NOT IN (7, 99)"), source_df
        ).missing()
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: row_multiset(missing_df)
        )
    assert actual == row_multiset(source_df.filter("id IN (7, 99)"))
    assert shuffle_bytes < 2 * 300_000


def test_upsert_detects_all_changes_without_shuffling_target_columns(spark):
    names = [f"value_{n}" for n in range(12)]
    fields = (
        Field("id", "bigint", required=True),
        *(Field(name, "bigint") for name in names),
    )
    exprs = (f"xxhash64(id, '{name}') AS {name}" for name in names[2:])
    target_df = spark.range(20_000).selectExpr(
        "id", "1L value_0", "bigint(NULL) value_1", *exprs
    )
    source_df = target_df.selectExpr(
        "if(id = 0, -1, id) AS id",
        "CASE WHEN id IN (1, 2) THEN NULL WHEN id = 3 THEN 2 ELSE value_0 END AS value_0",
        "if(id = 2, 1L, value_1) AS value_1",
        *names[2:],
    )
    with as_if_large(spark):
        changed_df = MergeBatch(
            TableSpec("wide", fields, key=("id",)), target_df, source_df
        ).upserted()
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: row_multiset(changed_df)
        )
    assert actual == row_multiset(source_df.filter("id <= 3"))
    assert shuffle_bytes < 20_000 * 2 * 10 * 8
