"""Tests that key sets too large to broadcast select or exclude rows without a full shuffle."""

from __future__ import annotations

import pytest

from tests.large_paths import as_if_large
from tests.support import row_multiset, table
from wardstar.operators import pruning
from wardstar.sources.store import TableStore

KEYS = [-(2**63), -65, -1, 0, 63, 64, 64, 2**40, None]
IDS = [*range(-200, 200), 64, -(2**63), 2**63 - 1, 2**40, None]


@pytest.fixture(params=[False, True], ids=["roomy", "colliding"])
def collides(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(pruning, "SIEVE_BITS", 67)
        monkeypatch.setattr(pruning, "SECOND_SIEVE_BITS", 7)
    return request.param


def test_prefilter_limits_exact_join_to_candidate_rows(spark, collides):
    input_rows = [(key, i) for i, key in enumerate(IDS)]
    df = table(spark, "id bigint, n int", input_rows)
    keys_df = table(spark, "id bigint", [*zip(KEYS)])
    expected_matches = row_multiset(
        row for row in input_rows if row[0] is not None and row[0] in KEYS
    )
    with as_if_large(spark):
        key_set = pruning.KeySet.of(keys_df, "id")
        num_candidates = key_set.candidates(df, "id").count()
        assert (
            num_candidates < len(input_rows) / 5
            and (num_candidates > expected_matches.total()) == collides
        )
        assert row_multiset(key_set.select(df, "id")) == expected_matches
        assert (
            row_multiset(pruning.exclude_keys(df, keys_df, "id"))
            == row_multiset(input_rows) - expected_matches
        )


def test_large_patch_replaces_only_matching_keys(spark, collides):
    existing = dict.fromkeys(range(-99, 99), 0)
    updates = dict.fromkeys(range(-120, 120, 9), 1)
    with as_if_large(spark), TableStore(spark).draft() as draft:
        draft.replace(
            "things", table(spark, "id bigint, n int", [*existing.items()]), "id"
        )
        draft.patch(
            "things", table(spark, "id bigint, n int", [*updates.items()]), ["id"]
        )
        assert row_multiset(draft["things"]) == row_multiset(
            (existing | updates).items()
        )
        key_set = pruning.KeySet.of(
            table(spark, "id bigint", [(5,), (6,), (105,)]), "id"
        )
        assert row_multiset(draft.rows_of("things", key_set, "id")) == row_multiset(
            [(5, 0), (6, 1), (105, 1)]
        )
