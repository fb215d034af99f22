"""Tests that small-batch lookups on a clustered table avoid a full table scan."""

from __future__ import annotations

import re

import pytest

from tests.support import row_multiset, settings, table
from tests.test_query_plans import explain_plan
from wardstar.model.spec import Field, TableSpec
from wardstar.model.star_tables import DIM_PATIENT, FACT_ENCOUNTERS
from wardstar.operators.pruning import KeySet
from wardstar.sources import store
from wardstar.warehouse.load import Warehouse

TABLE_SPEC = TableSpec(
    "things",
    (Field("sk", "bigint"), Field("id", "bigint", required=True), Field("size", "int")),
    key=("id",),
    surrogate="sk",
    cluster_by="id",
)


@pytest.mark.parametrize(("spec", "key"), [(FACT_ENCOUNTERS, 3), (DIM_PATIENT, 22)])
def test_partition_and_range_filters_are_pushed_down(spark, sample, spec, key):
    matched_df = sample.warehouse.star().matching(
        spec, table(spark, f"{spec.key[0]} bigint", [(key,)])
    )
    assert row_multiset(matched_df.select(*spec.key)) == row_multiset([(key,)])
    assert re.search(
        r"PartitionFilters: \[.*key_bucket#\d+ = \d", explain_plan(matched_df)
    )
    assert f"LessThanOrEqual({spec.key[0]},{key})" in explain_plan(matched_df)


@pytest.mark.parametrize("fold_bytes", [2**30, 0])
def test_lookups_and_surrogate_keys_are_correct_after_patches_and_compaction(
    spark, monkeypatch, fold_bytes
):
    monkeypatch.setattr(store, "FOLD_BYTES", fold_bytes)
    monkeypatch.setattr(store, "FOLD_SHARE", 0)
    warehouse, expected = Warehouse(spark), {}
    for step, num_buckets in enumerate([4, 16, 2, 8]):
        updates = dict.fromkeys(range(-step * 7, 60, step + 1), step)
        expected |= updates
        with settings(spark, {store.BUCKETS_SETTING: num_buckets}), warehouse.load(
            "test"
        ) as txn:
            batch_df = table(spark, "id bigint, size int", list(updates.items()))
            txn.upsert(TABLE_SPEC, batch_df, is_batch=step != 2)
            star = txn.publish()
        lookup_ids = [-3, 0, 7, 58, 2**40, None]
        key_set = KeySet.of(
            table(spark, "id bigint", [(key,) for key in lookup_ids]), "id"
        )
        matched_df = star.rows_of(TABLE_SPEC, key_set).select("id", "size")
        assert row_multiset(matched_df) == row_multiset(
            item for item in expected.items() if item[0] in lookup_ids
        )
        assert "PartitionFilters: [" in explain_plan(matched_df)
    assert star[TABLE_SPEC.name].select("sk").distinct().count() == len(expected)


def test_empty_key_set_returns_no_rows(spark, sample):
    key_set = KeySet.of(table(spark, "id bigint", [(None,)]), "id")
    assert (
        not key_set
        and sample.warehouse.star().rows_of(FACT_ENCOUNTERS, key_set).isEmpty()
    )
