"""Assign surrogate keys and consecutive ids in parallel, deterministically across retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from wardstar.operators.timeline import Timeline

# New rows are numbered in this many independent shards, which caps the parallelism.
KEY_SHARDS = 2**16


def shard_of(key: Sequence[str]) -> Column:
    return expr(f"pmod(xxhash64({', '.join(key)}), {KEY_SHARDS})")


def _fail_on_duplicate_flag(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job on the first row flagged with `_is_repeat`."""
    message = f"concat('key given twice: ', to_json(struct({', '.join(key)})))"
    return df.filter(f"assert_true(NOT _is_repeat, {message}) IS NULL")


def assert_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `df` with a lazy check that fails the job on a duplicate key."""
    is_duplicate = row_number().over(Window.partitionBy(*key).orderBy(lit(0))) > 1
    return _fail_on_duplicate_flag(df.withColumn("_is_repeat", is_duplicate), key).drop(
        "_is_repeat"
    )


def max_surrogate_key(target_df: DataFrame | None, surrogate_col: str) -> Column:
    """Return the maximum surrogate key in use, floored at 0."""
    if target_df is None:
        return lit(0)
    return target_df.select(greatest(F.max(surrogate_col), lit(0))).scalar()


def assign_surrogate_keys(
    df: DataFrame, key: Sequence[str], surrogate_col: str, above: Column
) -> DataFrame:
    """Assign a unique key greater than `above` wherever `surrogate_col` is null or missing.

    Rows are hashed by `key` into shards, and shard `i` assigns `i + 1`, `i + 1 + KEY_SHARDS` and
    so on. Keys have gaps, but depend only on the set of rows, not on partitioning or on row
    counts from other tasks. A duplicate `key` fails the job.
    """
    other_cols = [name for name in df.columns if name != surrogate_col]
    existing_key = surrogate_col if surrogate_col in df.columns else "NULL"
    natural_key = ", ".join(key)
    window = f"PARTITION BY _lane ORDER BY {natural_key}"
    # Add the shard column after the shuffle, because its random values would not compress.
    sharded = df.repartition(shard_of(key)).withColumn("_lane", shard_of(key))
    numbered = sharded.selectExpr(
        "*",
        f"count_if({existing_key} IS NULL) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _turn",
        f"lag(struct({natural_key})) OVER ({window}) <=> struct({natural_key}) AS _is_repeat",
    )
    new_key = expr(f"(_turn - 1) * {KEY_SHARDS} + _lane + 1") + above
    assigned_key = coalesce(expr(existing_key), new_key).alias(surrogate_col)
    return _fail_on_duplicate_flag(numbered, key).select(assigned_key, *other_cols)


def expand_with_ids(
    parents: DataFrame,
    *,
    order: str,
    count: str,
    first_id: int,
    id_name: str,
    position_name: str,
) -> DataFrame:
    """Explode each parent into `count` rows and assign consecutive ids starting at `first_id`.

    Ids are ordered by the unique column `order`. `position_name` is 1-based within each parent.
    """
    single_group = parents.withColumn("_all", isnull(order))
    timeline = Timeline.of(single_group, "_all", [order], summed=count)
    offsets = timeline.total_before("_offset", count).rows
    # `sequence(1, 0)` would count down instead of being empty.
    positions = when(col(count) > 0, sequence(lit(1), col(count)))
    exploded = offsets.withColumn(position_name, explode(positions))
    row_id = col("_offset") + col(position_name) + (first_id - 1)
    return exploded.withColumn(id_name, row_id).drop("_all", "_offset")
