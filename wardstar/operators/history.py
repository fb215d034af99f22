"""Build SCD Type 2 history with validity periods from successive states of an entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, struct

from wardstar.operators.timeline import Timeline
from wardstar.runtime.scratch import stage


def build_scd2_versions(
    states: DataFrame, *, by: str, time: str, attributes: Sequence[str]
) -> DataFrame:
    """Return a version for each state that differs from the previous one (null-safe comparison).

    `states` must be unique by `by` and `time`; a null time means an unbounded start. Adds a
    1-based `version_number`, `valid_from`, the exclusive `valid_to`, and `is_current`.
    """
    state = struct(*attributes)
    lagged_timeline = Timeline.of(states, by, [time], look_back=1).previous(
        _before=state
    )
    changes = lagged_timeline.rows.filter(~equal_null(state, "_before"))
    changes = changes.selectExpr(by, time, *attributes, "1 AS _one")
    if lagged_timeline.is_sliced:
        timeline = Timeline.of(stage(changes), by, [time], look_ahead=1, summed="_one")
    else:
        timeline = Timeline(changes, by, [time])
    versions = timeline.total_before("_earlier", "_one").following(valid_to=col(time))
    return versions.rows.selectExpr(
        by,
        "int(_earlier + 1) AS version_number",
        *attributes,
        f"{time} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
