"""Test that auditing large tables by id blocks and row buckets does not change the results."""

from __future__ import annotations

import pytest
from tests.support import row_multiset
from wardstar.operators import id_blocks
from wardstar.operators.compare import anti_join_by_digest

BOUNDARY_VALUES = [-(2**63), -32769, -32768, -1, 0, 32767, 32768, 2**63 - 1]


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


def test_find_missing_ids_is_exact_at_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(id_blocks, "CHUNK_ROWS", 1)
    df = ids(spark, [*BOUNDARY_VALUES, *BOUNDARY_VALUES, None])
    reference_df = ids(spark, [*BOUNDARY_VALUES[::2], None, 7])
    assert row_multiset(
        id_blocks.find_missing_ids(df, reference_df, "id")
    ) == row_multiset((n,) for n in BOUNDARY_VALUES[1::2])


@pytest.mark.parametrize("key", [["id"], ["id", "other"]])
@pytest.mark.parametrize("more", [[], [-1], [None, None]])
def test_only_keys_without_duplicates_are_proven_unique(spark, key, more):
    df = ids(spark, BOUNDARY_VALUES + more).selectExpr("id", "id AS other")
    assert id_blocks.is_proven_unique(df, key) == (not more)


@pytest.mark.parametrize("null_safe", [False, True])
def test_anti_join_by_digest_returns_unmatched_rows(spark, null_safe):
    source_df = ids(spark, [1, 2, 2, 3, 4, None])
    target_df = ids(spark, [1, 3, 3, 5, None])
    expected = [(2,), (2,), (4,)] + ([] if null_safe else [(None,)])
    assert row_multiset(
        anti_join_by_digest(source_df, target_df, ["id"], null_safe=null_safe)
    ) == row_multiset(expected)
