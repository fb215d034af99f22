"""Resolve chains of linked rows to their terminal row using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardstar.operators.joins import union_by_name
from wardstar.runtime.scratch import create_scratch_dir, stage


def resolve_chains(df: DataFrame, *, row_id: str, link: str, carry: str) -> DataFrame:
    """Find each row's terminal row, adding `last_id`, `last_value` and hop count `links_to_end`.

    `link` holds the id of another row, or null; `last_value` is the terminal row's `carry`. Each
    iteration replaces an unresolved row's pointer with its target's pointer, doubling the distance
    covered, so a chain of n rows takes about log2(n) joins and is never collected into one task.
    Raises `ValueError` if the links form a cycle.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "chains")
    state = df.selectExpr(
        "*",
        f"coalesce({link}, {row_id}) AS last_id",
        f"{carry} AS last_value",
        f"bigint({link} IS NOT NULL) AS links_to_end",
        f"{link} IS NULL AS _ended",
    )
    resolved_dfs, unresolved_count = [], None
    while True:
        state = stage(state, scratch_dir)
        unresolved_df = state.filter("NOT _ended")
        previous_count = unresolved_count
        unresolved_count = unresolved_df.count()
        if unresolved_count == 0:
            return union_by_name([*resolved_dfs, state]).drop("_ended")
        if unresolved_count == previous_count:
            raise ValueError(f"{link} leads {unresolved_count} rows into a cycle")
        targets = union_by_name([*resolved_dfs, state]).selectExpr(
            f"{row_id} AS last_id",
            "struct(last_id, last_value, links_to_end, _ended) AS _target",
        )
        resolved_dfs.append(state.filter("_ended"))
        state = unresolved_df.join(targets, "last_id").selectExpr(
            *df.columns,
            "_target.last_id",
            "_target.last_value",
            "links_to_end + _target.links_to_end AS links_to_end",
            "_target._ended",
        )
