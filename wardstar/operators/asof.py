"""As-of and range joins that avoid pairwise row comparison.

Non-equi joins would be quadratic in the number of rows per key. Instead, probes (the left side)
and events (the right side) are unioned into one `Timeline` and matched in a single sorted pass.
Null join keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from wardstar.operators.joins import union_by_name
from wardstar.operators.skew import repartition_by_row_count
from wardstar.operators.timeline import Timeline, find_skewed_keys

# Sort priority among rows with the same timestamp.
_BEFORE_EVENTS, _EVENT, _AFTER_EVENTS = -1, 0, 1
_ORDER = ("_at", "_place", "_tie")
_IS_EVENT = f"_place = {_EVENT}"
_IS_PROBE = f"_place != {_EVENT}"


def _prepare_events(
    events: DataFrame, by: str, time: str, tie: str, **values: Column
) -> DataFrame:
    """Drop events with a null join key and project the rest for the union with the probes."""
    return events.filter(isnotnull(by)).select(
        by,
        col(time).alias("_at"),
        lit(_EVENT).alias("_place"),
        col(tie).alias("_tie"),
        *(value.alias(name) for name, value in values.items()),
    )


def _add_sort_keys(
    probes: DataFrame, at: Column, priority: int, row_id: str
) -> DataFrame:
    return probes.withColumns({"_at": at, "_place": lit(priority), "_tie": col(row_id)})


def _when_event(column: str) -> Column:
    return expr(f"CASE WHEN {_IS_EVENT} THEN {column} END")


def asof_next(
    probes: DataFrame,
    events: DataFrame,
    *,
    by: str,
    row_id: str,
    after: str,
    time: str,
    value: Column,
    name: str,
    probes_are_events: bool = False,
) -> DataFrame:
    """Add column `name` with the `value` of the first event where `time` > `after`.

    This forward as-of join skips an event with the probe's own `row_id` and breaks ties by lowest
    id. `value` must not be null; wrap nullable columns in a struct. Set `probes_are_events` if
    every probe is also an event, so that only the events are sampled for skewed keys.
    """
    probe_rows = _add_sort_keys(probes, col(after), _AFTER_EVENTS, row_id)
    event_rows = _prepare_events(
        events.filter(isnotnull(time)), by, time, row_id, _value=value
    )
    combined = union_by_name([probe_rows, event_rows])
    sample_source = events if probes_are_events else None
    timeline = Timeline.of(
        combined, by, _ORDER, among=_IS_EVENT, look_ahead=2, sized_like=sample_source
    )
    return _with_next_value(timeline, probes, name)


def _with_next_value(timeline: Timeline, probes: DataFrame, name: str) -> DataFrame:
    timeline = timeline.following(_first=col("_value"), _first_id=_when_event("_tie"))
    timeline = timeline.following(_second=_when_event("_first"))
    next_value = expr(
        "CASE WHEN _at IS NOT NULL THEN if(_first_id = _tie, _second, _first) END"
    )
    return timeline.rows.filter(_IS_PROBE).select(
        *probes.columns, next_value.alias(name)
    )


def asof_next_within(
    df: DataFrame, *, by: str, row_id: str, after: str, time: str, name: str
) -> list[DataFrame]:
    """Run `asof_next` as a self-join for the next `time`, returning disjoint DataFrames.

    Rows with non-skewed keys are shuffled once before being expanded into a probe and an event.
    They form the first DataFrame and stay partitioned by `by`, so join on that key before unioning
    the results. Skewed keys, if any, are processed in slices and returned in a second DataFrame.
    """
    row_count, skewed_keys = find_skewed_keys(df, by)
    non_skewed_df, skewed_results = df, []
    if skewed_keys:
        in_skewed_keys = col(by).isin([key for key in skewed_keys if key is not None])
        is_skewed = when(isnull(by), None in skewed_keys).otherwise(in_skewed_keys)
        non_skewed_df = df.filter(~is_skewed)
        skewed_df = df.filter(is_skewed)
        join_kwargs = {
            "by": by,
            "row_id": row_id,
            "after": after,
            "time": time,
            "name": name,
        }
        skewed_results.append(
            asof_next(
                skewed_df,
                skewed_df,
                **join_kwargs,
                value=col(time),
                probes_are_events=True,
            )
        )
    stack_expr = (
        f"stack(2, {time}, {_EVENT}, {after}, {_AFTER_EVENTS}) AS (_at, _place)"
    )
    combined = (
        repartition_by_row_count(non_skewed_df, by, 2 * row_count)
        .selectExpr("*", f"{row_id} AS _tie", stack_expr)
        .filter(f"{_IS_PROBE} OR (_at IS NOT NULL AND {by} IS NOT NULL)")
        .withColumn("_value", _when_event("_at"))
    )
    return [_with_next_value(Timeline(combined, by, _ORDER), df, name), *skewed_results]


def asof_latest(
    probes: DataFrame,
    events: DataFrame,
    *,
    by: str,
    row_id: str,
    at: str,
    time: str,
    tie: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the `value` of the latest event where `time` <= `at`.

    This backward as-of join breaks ties by greatest `tie`. Events with a null time precede all
    others and are the only ones a probe with a null time can match. `value` must not be null.
    """
    probe_rows = _add_sort_keys(probes, col(at), _AFTER_EVENTS, row_id)
    event_rows = _prepare_events(events, by, time, tie, _value=value)
    timeline = Timeline.of(
        union_by_name([probe_rows, event_rows]),
        by,
        _ORDER,
        among=_IS_EVENT,
        look_back=1,
    )
    filled_df = timeline.previous(**{name: col("_value")}).rows
    return filled_df.filter(_IS_PROBE).select(*probes.columns, name)


def count_in_ranges(
    probes: DataFrame,
    events: DataFrame,
    *,
    by: str,
    row_id: str,
    time: str,
    ranges: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Add a column per named range counting the events whose `time` falls in that range.

    The start is exclusive and the end inclusive. A probe that is also an event counts itself.
    Probes must be unique by `row_id`. The count is 0 if a range is reversed or has a null bound.
    """
    bounds = array(*(bound for pair in ranges.values() for bound in pair))
    probe_rows = probes.select("*", posexplode(bounds).alias("_bound", "_at"))
    probe_rows = _add_sort_keys(probe_rows, col("_at"), _AFTER_EVENTS, row_id)
    event_rows = _prepare_events(
        events.filter(isnotnull(time)), by, time, row_id, _one=lit(1)
    )
    timeline = Timeline.of(
        union_by_name([probe_rows, event_rows]),
        by,
        _ORDER,
        among=_IS_EVENT,
        summed="_one",
    )
    running_counts = timeline.total_before("_passed", "_one").rows.filter(_IS_PROBE)

    def running_count_at(bound_index: int) -> str:
        return f"max(CASE WHEN _bound = {bound_index} AND _at IS NOT NULL THEN _passed END)"

    count_exprs = (
        expr(
            f"greatest({running_count_at(2 * i + 1)} - {running_count_at(2 * i)}, 0)"
        ).alias(name)
        for i, name in enumerate(ranges)
    )
    return running_counts.groupBy(*probes.columns).agg(*count_exprs)


def count_starts_within(
    intervals: DataFrame,
    events: DataFrame,
    *,
    by: str,
    row_id: str,
    start: str,
    end: str,
) -> DataFrame:
    """Count the other events that start within each interval or exactly at its end.

    Every interval must also be in `events` and end after it starts. Adds `starts_inside` (the
    count in `[start, end)`), `starts_at_end`, and `first_start`, the earliest of those starts.
    """
    stack_expr = f"""
        stack(3, 'opens', {start}, {_BEFORE_EVENTS},
                 'closes', {end}, {_BEFORE_EVENTS},
                 'closed', {end}, {_AFTER_EVENTS}) AS (_point, _at, _place)
    """
    probe_rows = intervals.selectExpr("*", f"{row_id} AS _tie", stack_expr)
    event_rows = _prepare_events(
        events.filter(isnotnull(start)), by, start, row_id, _one=lit(1)
    )
    combined = union_by_name([probe_rows, event_rows])
    timeline = (
        Timeline.of(combined, by, _ORDER, among=_IS_EVENT, look_ahead=2, summed="_one")
        .following(_first=_when_event("_at"))
        .following(_second=_when_event("_first"))
        .total_before("_passed", "_one")
    )

    def value_at(boundary: str, column: str) -> Column:
        return expr(f"max(CASE WHEN _point = '{boundary}' THEN {column} END)")

    count_before_start, count_before_end, count_through_end = (
        value_at(boundary, "_passed") for boundary in ("opens", "closes", "closed")
    )
    # An interval's first event starts with the interval, so the second is the earliest other start.
    return (
        timeline.rows.filter(_IS_PROBE)
        .groupBy(*intervals.columns)
        .agg(
            (count_before_end - count_before_start - 1).alias("starts_inside"),
            (count_through_end - count_before_end).alias("starts_at_end"),
            when(
                count_through_end - count_before_start > 1, value_at("opens", "_second")
            ).alias("first_start"),
        )
    )
