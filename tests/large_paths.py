"""Helpers for forcing large-table code paths on small test data and inspecting shuffles."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import settings
from tests.test_query_plans import NO_BROADCAST, explain_plan
from wardstar.operators import joins, skew

T = TypeVar("T")


@contextmanager
def as_if_large(spark: SparkSession, task_rows: int = 1_000_000) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(skew, "TASK_ROWS", task_rows, raising=False)
        yield


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def max_shuffle_partitions(df: DataFrame) -> int:
    """Return the largest partition count among the plan's shuffles that AQE cannot coalesce."""
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", explain_plan(df))),
        default=0,
    )


def _total_shuffle_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run `action` and return its result and the shuffle bytes the local session wrote meanwhile."""
    bytes_before = _total_shuffle_bytes(spark)
    return action(), _total_shuffle_bytes(spark) - bytes_before
