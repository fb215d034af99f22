"""Test comparison, ranking, co-occurrence, chain and lookup operators against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.support import row_multiset, table
from wardstar.operators import joins
from wardstar.operators.chains import resolve_chains
from wardstar.operators.compare import (
    checksum,
    profile_key_uniqueness,
    count_occurrences,
)
from wardstar.runtime.scratch import stage


def test_checksum_detects_differences_and_ignores_row_order(spark):
    def compute_checksum(rows):
        return (
            table(spark, "a string, b string", rows)
            .agg(checksum(["a", "b"]))
            .first()[0]
        )

    datasets = [
        [],
        [("x", None)],
        [(None, "x")],
        [("x", "")],
        [("X", "")],
        [("xy", "z")],
        [("x", "yz")],
        [("x", None)] * 2,
        [("y", None)] * 2,
        [("x", "1"), ("y", "2")],
        [("x", "2"), ("y", "1")],
    ]
    assert len({compute_checksum(rows) for rows in datasets}) == len(datasets)
    assert compute_checksum(datasets[-1]) == compute_checksum(datasets[-1][::-1])


def test_count_occurrences_counts_duplicates_and_matches_nulls(spark):
    left_df = table(spark, "a string", [("x",), ("x",), (None,)])
    right_df = table(spark, "a string", [("x",), (None,), ("y",)])
    expected = [("x", 2, 1), (None, 1, 1), ("y", 0, 1)]
    assert row_multiset(
        count_occurrences(left_df, right_df, ("left", "right"))
    ) == row_multiset(expected)
    with pytest.raises(ValueError, match="cannot compare"):
        count_occurrences(left_df, table(spark, "a int", []), ("left", "right"))


def test_key_profile_returns_zeros_for_empty_table(spark):
    assert tuple(profile_key_uniqueness(table(spark, "a int", []), ["a"]).first()) == (
        0,
        0,
        0,
        0,
    )


def _make_baskets(spark):
    """Return two item DataFrames (a third of rows in basket 0) and each basket's two item sets."""
    rng = random.Random(2)
    dfs = []
    item_sets = defaultdict(lambda: (set(), set()))
    for side, item_col in enumerate("ab"):
        rows = [
            (
                rng.choice([None, *[0] * 30, *range(60)]),
                rng.choice([None, 9, 9, 9, 10, 10, 11, 12]),
            )
            for _ in range(260)
        ]
        dfs.append(table(spark, f"basket bigint, {item_col} bigint", rows))
        for basket, item in rows:
            if basket is not None and item is not None:
                item_sets[basket][side].add(item)
    return dfs, list(item_sets.values())


def _run_follow_links(spark, links):
    rows = [(row_id, next_id, f"row {row_id}") for row_id, next_id in links.items()]
    links_df = table(spark, "id bigint, link bigint, name string", rows)
    return resolve_chains(links_df, row_id="id", link="link", carry="name")


def test_resolve_chains_handles_long_and_converging_chains(spark):
    links = {row_id: row_id + 1 for row_id in range(70)} | {
        70: None,
        80: None,
        90: 35,
        91: 35,
        92: 91,
    }
    expected = []
    for row_id, next_id in links.items():
        terminal_id, hops = row_id, 0
        while links[terminal_id] is not None:
            terminal_id, hops = links[terminal_id], hops + 1
        expected.append(
            (row_id, next_id, f"row {row_id}", terminal_id, f"row {terminal_id}", hops)
        )
    assert row_multiset(_run_follow_links(spark, links)) == row_multiset(expected)


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        _run_follow_links(spark, {1: 2, 2: 3, 3: 1, 4: None})


def test_broadcast_requires_known_size_within_threshold(spark, monkeypatch):
    unstaged_df = spark.range(10)
    staged_df = stage(unstaged_df)
    assert joins.broadcast_if_small(staged_df) is not staged_df
    assert joins.broadcast_if_small(unstaged_df) is unstaged_df
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert joins.broadcast_if_small(staged_df) is staged_df
