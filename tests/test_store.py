"""Tests for atomic publishing, layered tables and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import row_multiset, table
from wardstar.runtime.scratch import shared_root, stage
from wardstar.sources import store as store_module
from wardstar.sources.store import ConcurrentPublish, TableStore

SCHEMA = "id bigint, value int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def test_publish_is_atomic_across_tables(spark, store):
    with store.draft() as draft:
        draft.replace("a", table(spark, SCHEMA, [(1, 1)]))
        draft.replace("b", draft["a"])
        assert not store.latest()
        draft.publish()
    assert sorted(store.latest()) == ["a", "b"]


def test_failed_draft_rolls_back_and_preserves_existing_files(spark, store):
    store.save("a", table(spark, SCHEMA, [(1, 1)]))
    files_before = set(Path(store.location.uri).rglob("*"))
    with pytest.raises(RuntimeError), store.draft() as draft:
        draft.replace("a", table(spark, SCHEMA, [(2, 2)]))
        raise RuntimeError("stopped")
    assert set(Path(store.location.uri).rglob("*")) == files_before
    assert row_multiset(store.latest()["a"]) == row_multiset([(1, 1)])


def test_snapshot_is_isolated_from_later_writes(spark, store):
    store.save("a", table(spark, SCHEMA, [(1, 1)]))
    snapshot = store.latest()
    store.save("a", table(spark, SCHEMA, []))
    assert row_multiset(snapshot["a"]) == row_multiset([(1, 1)])
    assert store.latest()["a"].isEmpty()


def test_superseded_folders_exclude_those_used_by_retained_versions(spark, store):
    for name in ("a", "b", "a"):
        store.save(name, table(spark, SCHEMA, [(1, 1)]))
    assert store.superseded_folders(keep_versions=1) == store.history()[0].folders("a")
    assert store.superseded_folders(keep_versions=2) == []


def test_concurrent_publish_rejects_stale_draft(spark, store):
    with store.draft() as stale_draft:
        stale_draft.replace("a", table(spark, SCHEMA, [(1, 1)]))
        store.save("a", table(spark, SCHEMA, [(2, 2)]))
        with pytest.raises(ConcurrentPublish):
            stale_draft.publish()
    assert row_multiset(store.latest()["a"]) == row_multiset([(2, 2)])


def test_append_rejects_schema_mismatch(spark, store):
    store.save("a", table(spark, SCHEMA, [(1, 1)]))
    with store.draft() as draft, pytest.raises(ValueError, match="holds"):
        draft.append("a", table(spark, "id bigint, value string", []))


def test_patch_preserves_column_order_and_replaces_all_matching_rows(spark, store):
    store.save("a", table(spark, SCHEMA, [(1, 7), (2, 7), (3, 8)]))
    with store.draft() as draft:
        draft.patch("a", table(spark, SCHEMA, [(4, 7)]), ["value"])
        assert row_multiset(draft["a"]) == row_multiset([(3, 8), (4, 7)])


@pytest.mark.parametrize(
    ("fold_bytes", "keeps_first_layer"), [(2**30, True), (0, False)]
)
def test_patches_and_appends_survive_compaction(
    spark, store, monkeypatch, fold_bytes, keeps_first_layer
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    monkeypatch.setattr(store_module, "FOLD_BYTES", fold_bytes)
    expected = dict.fromkeys([None, 0, 1, 2, 3], 0)
    store.save("a", table(spark, SCHEMA, list(expected.items())))
    (first_layer,) = store.latest().folders("a")
    for step in range(1, 5):
        patched = {step % 3 or None: step, 99 + step: -step}
        appended = {100 + step: step}
        with store.draft() as draft:
            draft.patch(
                "a",
                table(spark, SCHEMA, list(patched.items())),
                ["id"],
                nullable_key=True,
            )
            draft.append("a", table(spark, SCHEMA, list(appended.items())))
            draft.publish()
        expected |= patched | appended
        assert row_multiset(store.latest()["a"]) == row_multiset(expected.items())
        assert len(store.latest().folders("a")) <= 3
    assert (first_layer in store.latest().folders("a")) == keeps_first_layer


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert row_multiset(staged_df) == row_multiset([(0,), (1,), (2,)])
    assert all(
        shared_root(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
