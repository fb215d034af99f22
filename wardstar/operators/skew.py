"""Estimate table and key sizes cheaply, to bound task size and split only skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, grouping

from wardstar.operators.joins import is_small, union_by_name

# Expected number of sampled rows for a key with `resolution` rows.
SAMPLE_ROWS = 20
# Approximate number of narrow rows that one task should sort or group.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class KeySizes:
    """Estimated row counts. Use them only to choose a plan; they must never affect results."""

    total: int
    largest: int


def sampling_rate(resolution: int) -> float:
    return min(1.0, SAMPLE_ROWS / resolution)


def estimate_key_sizes(df: DataFrame, by: str, resolution: int) -> KeySizes:
    """Estimate row counts from one small sample of the key, reliable from `resolution` rows up."""
    rate = sampling_rate(resolution)
    counts = df.select(by).sample(rate, seed=0).rollup(by).count().select("count")
    # The highest count is the grand total; the second highest belongs to the largest key.
    top_counts = [
        round(count / rate) for (count,) in counts.orderBy(desc("count")).take(2)
    ]
    return KeySizes(*top_counts) if top_counts else KeySizes(0, 0)


def estimate_largest_keys(
    df: DataFrame, by: str, resolution: int, max_keys: int
) -> tuple[int, dict[object, int]]:
    """Estimate the total row count and the row counts of the `max_keys` largest keys."""
    rate = sampling_rate(resolution)
    groups = df.select(by).sample(rate, seed=0).rollup(by)
    counts = groups.agg(F.count("*").alias("_rows"), grouping(by).alias("_is_total"))
    top_counts = counts.orderBy(desc("_is_total"), desc("_rows")).take(max_keys + 1)
    sizes = [(key, round(count / rate)) for key, count, _ in top_counts]
    return (sizes[0][1], dict(sizes[1:])) if sizes else (0, {})


def repartition_by_row_count(df: DataFrame, by: str, total: int) -> DataFrame:
    """Repartition on `by` into enough partitions for `total` rows.

    Spark sizes tasks by compressed bytes. Narrow rows of ids take ten times that space in a hash
    table or sort, so such tasks would otherwise spill.
    """
    if total <= TASK_ROWS:
        return df.repartition(by)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(total / TASK_ROWS)), by)


def repartition_for_grouping(df: DataFrame, by: str) -> DataFrame:
    """Repartition into bounded-size tasks for a high-cardinality grouping that includes `by`.

    The aggregation then needs no extra shuffle, and no task pre-aggregates a whole file. Small
    tables are unchanged, as are those with a hot key that needs map-side aggregation.
    """
    return co_partition([df], by)[0]


def co_partition(tables: Sequence[DataFrame], by: str) -> Sequence[DataFrame]:
    """Co-partition tables as in `repartition_for_grouping`, so they also join without a shuffle."""
    keys = union_by_name(table.select(by) for table in tables)
    if is_small(keys):
        return tables
    sizes = estimate_key_sizes(keys, by, TASK_ROWS // 10)
    if sizes.largest <= TASK_ROWS < sizes.total:
        return [repartition_by_row_count(table, by, sizes.total) for table in tables]
    return tables
