"""Test that the grain of a large table is profiled with bounded task sizes."""

from __future__ import annotations

from tests.large_paths import as_if_large, max_shuffle_partitions
from wardstar.operators.compare import profile_key_uniqueness


def test_key_profile_counts_duplicates_and_nulls_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id DIV 3, 7) AS visit", "id % 2 AS code"
    )
    with as_if_large(spark, task_rows=1_000):
        profile_df = profile_key_uniqueness(df, ["visit", "code"])
        assert max_shuffle_partitions(profile_df) >= 25
        assert tuple(profile_df.first()) == (30_000, 20_000, 10_000, 2)
