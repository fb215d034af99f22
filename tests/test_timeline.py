"""Compare `Timeline`-based operators with brute-force results, with and without hot-key slicing."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support import row_multiset, settings, table
from wardstar.operators.asof import (
    asof_latest,
    asof_next,
    count_in_ranges,
    count_starts_within,
)
from wardstar.operators.history import build_scd2_versions
from wardstar.operators.keys import expand_with_ids
from wardstar.operators.timeline import MIN_SLICE_ROWS_SETTING, Timeline

SCHEMA = "id bigint, who bigint, opens bigint, closes bigint"


def _generate_intervals() -> list[tuple]:
    """Generate intervals with tied, reversed and null bounds.

    About half the rows share one hot key, and many have a null key.
    """
    rng = random.Random(3)
    times = [None, *range(40)]
    keys = [None, None, 0, 0, 0, 0, 0, 1, 2]
    return [
        (row_id, rng.choice([*keys, row_id + 10]), rng.choice(times), rng.choice(times))
        for row_id in range(300)
    ]


INTERVALS = _generate_intervals()


def interval_starts_for_key(key):
    return [
        (s[2], s[0])
        for s in INTERVALS
        if key is not None and s[1] == key and s[2] is not None
    ]


@pytest.fixture(params=["whole", "sliced"])
def slicing(spark, request):
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: 5} if request.param == "sliced" else {}
    ):
        yield


@pytest.fixture
def spans(spark, slicing):
    return table(spark, SCHEMA, INTERVALS)


def test_asof_next_is_strictly_later_and_excludes_self_matches(spans):
    def expected(row_id, key, end):
        later = [
            s
            for s in interval_starts_for_key(key)
            if end is not None and s[0] > end and s[1] != row_id
        ]
        return min(later)[1] if later else None

    actual = asof_next(
        spans,
        spans,
        by="who",
        row_id="id",
        after="closes",
        time="opens",
        value=col("id"),
        name="next",
    )
    assert row_multiset(actual) == row_multiset(
        (*s, expected(s[0], s[1], s[3])) for s in INTERVALS
    )


def test_asof_latest_treats_null_start_as_unbounded(spans):
    def expected(key, end):
        unbounded = [
            (-1, s[0]) for s in INTERVALS if key is not None and s[1:3] == (key, None)
        ]
        started = [
            s for s in interval_starts_for_key(key) if end is not None and s[0] <= end
        ]
        return max(unbounded + started, default=(None, None))[1]

    actual = asof_latest(
        spans,
        spans,
        by="who",
        row_id="id",
        at="closes",
        time="opens",
        tie="id",
        value=col("id"),
        name="latest",
    )
    assert row_multiset(actual) == row_multiset(
        (*s, expected(s[1], s[3])) for s in INTERVALS
    )


def test_count_in_ranges_excludes_start_and_includes_end(spans):
    def expected(key, low, high):
        return (
            0
            if None in (low, high)
            else sum(low < time <= high for time, _ in interval_starts_for_key(key))
        )

    ranges = {"inside": (col("opens"), col("closes")), "early": (lit(5), col("opens"))}
    actual = count_in_ranges(
        spans, spans, by="who", row_id="id", time="opens", ranges=ranges
    )
    assert row_multiset(actual) == row_multiset(
        (*s, expected(*s[1:]), expected(s[1], 5, s[2])) for s in INTERVALS
    )


def test_counts_starts_within_interval(spans):
    def expected(row_id, key, start, end):
        times = [
            time
            for time, other_id in interval_starts_for_key(key)
            if other_id != row_id and start <= time <= end
        ]
        return len(times) - times.count(end), times.count(end), min(times, default=None)

    valid_spans = spans.filter("who IS NOT NULL AND closes > opens")
    actual = count_starts_within(
        valid_spans, spans, by="who", row_id="id", start="opens", end="closes"
    )
    assert row_multiset(actual) == row_multiset(
        (*s, *expected(*s)) for s in INTERVALS if None not in s and s[3] > s[2]
    )


def test_scd2_creates_version_only_when_attributes_change(spark, slicing):
    rng = random.Random(5)
    history_lengths = {0: 200, 1: 3, 2: 0}
    states = [
        (key, time, rng.choice(["a", "a", "A", None]))
        for key, length in history_lengths.items()
        for time in (None, *range(length))
    ]
    expected = []
    for key in history_lengths:
        history = [state for state in states if state[0] == key]
        changes = [
            curr
            for prev, curr in zip([None, *history], history)
            if prev is None or prev[2] != curr[2]
        ]
        end_times = [*(time for _, time, _ in changes[1:]), None]
        for version, ((_, time, value), end) in enumerate(
            zip(changes, end_times), start=1
        ):
            expected.append((key, version, value, time, end, end is None))
    df = table(
        spark, "who bigint, time bigint, value string", rng.sample(states, len(states))
    )
    assert row_multiset(
        build_scd2_versions(df, by="who", time="time", attributes=["value"])
    ) == row_multiset(expected)


def test_expanded_rows_get_consecutive_ids_in_parent_order(spark, slicing):
    counts = [parent * 7 % 4 for parent in range(150)]
    parents = table(spark, "parent bigint, n int", list(enumerate(counts)))
    actual = expand_with_ids(
        parents,
        order="parent",
        count="n",
        first_id=100,
        id_name="id",
        position_name="position",
    )
    assert row_multiset(actual.select("parent", "position", "id")) == row_multiset(
        (parent, position + 1, first_id + position)
        for parent, (count, first_id) in enumerate(
            zip(counts, accumulate(counts, initial=100))
        )
        for position in range(count)
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_with_tied_timestamps_is_split_across_partitions(spark, hot_key):
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS who"
    df = spark.range(240_000).selectExpr("id", key_expr, "0 AS time", "1 AS one")
    timeline = Timeline.of(df, "who", ["time", "id"], summed="one").total_before(
        "passed", "one"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        hot_key_rows = timeline.rows.withColumn("task", spark_partition_id()).filter(
            "id % 3 = 0"
        )
        mismatch_count = expr("count_if(passed != id / 3)")
        partition_stats = (
            hot_key_rows.groupBy("task").agg(F.count("*"), mismatch_count).collect()
        )
    assert sum(mismatches for _, _, mismatches in partition_stats) == 0
    assert max(size for _, size, _ in partition_stats) < 80_000 / 2


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(240_000).selectExpr("id", "id % 1000 AS who")
    assert not Timeline.of(df, "who", ["id"]).is_sliced
