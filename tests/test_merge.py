"""Tests for upserts, inserts and surrogate keys, using loads of a small table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tests.support import row_multiset, index_by_first_column, table
from wardstar.model.spec import Field, TableSpec
from wardstar.model.star_tables import LOAD_TIMESTAMP
from wardstar.operators import joins
from wardstar.operators.constraints import ConstraintViolation, count_violations
from wardstar.operators.keys import assign_surrogate_keys
from wardstar.operators.merge import first_per_key, last_per_key
from wardstar.runtime.scratch import stage
from wardstar.warehouse.load import LoadTransaction, Warehouse

ITEMS = TableSpec(
    "items",
    (
        Field("id", "bigint", required=True),
        Field("sk", "bigint", required=True, unique=True),
        Field("name", "string", max_length=5),
        LOAD_TIMESTAMP,
    ),
    key=("id",),
    surrogate="sk",
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def merge_and_publish(warehouse, merge_fn, rows):
    with warehouse.load("test") as txn:
        merge_fn(txn, ITEMS, table(warehouse.spark, "id bigint, name string", rows))
        return index_by_first_column(txn.publish()[ITEMS.name])


def test_upsert_updates_inserts_preserves_keys_and_never_deletes(warehouse):
    before = merge_and_publish(
        warehouse, LoadTransaction.upsert, [(5, "a"), (6, "b"), (7, "c"), (8, None)]
    )
    after = merge_and_publish(
        warehouse, LoadTransaction.upsert, [(5, "A"), (6, None), (8, None), (1, "new")]
    )
    names = {item_id: row.name for item_id, row in after.items()}
    assert names == {1: "new", 5: "A", 6: None, 7: "c", 8: None}
    assert all(after[item_id].sk == row.sk > 0 for item_id, row in before.items())
    assert after[1].sk > max(row.sk for row in before.values())
    assert {
        item_id
        for item_id, row in before.items()
        if after[item_id].load_ts > row.load_ts
    } == {5, 6}


def test_insert_missing_preserves_existing_rows(warehouse):
    before = merge_and_publish(warehouse, LoadTransaction.insert_missing, [(5, "a")])
    after = merge_and_publish(
        warehouse, LoadTransaction.insert_missing, [(5, "other"), (1, "new")]
    )
    assert after[5] == before[5]
    assert after[1].sk > after[5].sk
    assert (
        merge_and_publish(
            warehouse, LoadTransaction.insert_missing, [(5, "other"), (1, "again")]
        )
        == after
    )


@pytest.mark.parametrize("stored", [[], [(5, "a")]])
def test_upsert_rejects_duplicate_keys(warehouse, stored):
    if stored:
        merge_and_publish(warehouse, LoadTransaction.upsert, stored)
    with pytest.raises(Exception, match="key given twice"):
        merge_and_publish(warehouse, LoadTransaction.upsert, [(5, "a"), (5, "b")])
    assert warehouse.store.latest().version == len(stored)


def test_constraint_violation_blocks_publish(warehouse):
    with pytest.raises(ConstraintViolation) as exc_info:
        merge_and_publish(
            warehouse, LoadTransaction.upsert, [(1, "too long"), (None, "a")]
        )
    assert exc_info.value.counts == {"items.name_length": 1, "items.id_not_null": 1}
    assert not warehouse.star()


@pytest.mark.parametrize(
    "small_bytes", [0, 2_000, 2**20], ids=["neither", "rows", "both"]
)
def test_counts_foreign_key_violations_at_any_broadcast_threshold(
    spark, monkeypatch, small_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", small_bytes)
    fields = (Field("id", "int"), Field("sk", "bigint", references=ITEMS))
    child_spec = TableSpec("uses", fields, key=("id",))
    child_df = table(
        spark, child_spec.schema, [(1, 5), (2, -5), (3, -5), (3, None)]
    ).repartition(1)
    parent_tables = {ITEMS.name: stage(spark.range(5_000).toDF("sk"))}
    violations_df = count_violations(stage(child_df), child_spec, parent_tables)
    assert row_multiset(violations_df) == row_multiset(
        [("sk_listed", 2), ("id_unique", 2)]
    )


def test_accumulate_treats_null_as_a_key(spark, warehouse):
    totals_spec = TableSpec(
        "totals", (Field("name", "string"), Field("n", "bigint")), key=("name",)
    )
    for rows in ([("a", 1), (None, 2)], [(None, 3), ("b", 4)]):
        with warehouse.load("test") as txn:
            txn.accumulate(totals_spec, table(spark, totals_spec.schema, rows))
            txn.publish()
    assert row_multiset(warehouse.star()["totals"]) == row_multiset(
        [("a", 1), (None, 5), ("b", 4)]
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def build_keyed_df(num_partitions):
        df = spark.range(-100_000, 100_000).repartition(num_partitions)
        return assign_surrogate_keys(df, ["id"], "sk", above=lit(40))

    min_key, distinct_count = (
        build_keyed_df(3).agg(F.min("sk"), count_distinct("sk")).first()
    )
    assert min_key > 40 and distinct_count == 200_000
    assert build_keyed_df(3).exceptAll(build_keyed_df(11)).isEmpty()


def test_first_and_last_per_key_return_whole_rows(spark):
    changes = [
        (1, 1, 1, "a"),
        (1, 2, 1, "b"),
        (1, 2, 2, None),
        (1, 2, 2, None),
        (2, 0, 0, "c"),
    ]
    df = table(spark, "id bigint, time int, tie int, value string", changes)
    assert row_multiset(first_per_key(df, ["id"], ["time", "tie"])) == row_multiset(
        [changes[0], changes[4]]
    )
    assert row_multiset(last_per_key(df, ["id"], ["time", "tie"])) == row_multiset(
        changes[3:]
    )
