"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, equal_null, lit

from wardstar.runtime.files import Location

BROADCAST_BYTES = 8 * 2**20
BROADCAST_FILES = 64


def is_small(table: DataFrame) -> bool:
    """Return whether `table` is file-backed and within the broadcast size and file count limits."""
    files = table.inputFiles()
    if not 0 < len(files) <= BROADCAST_FILES:
        return False
    spark = table.sparkSession
    return (
        sum(Location(spark, unquote(file)).size() for file in files) <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    Otherwise Spark plans the join, shuffling it and splitting skewed partitions. Checking file
    sizes helps for tables derived from several small ones, whose size Spark overestimates.
    `table` must not have more rows than its input files.
    """
    return broadcast(table) if is_small(table) else table


def look_up(
    df: DataFrame, table: DataFrame, join_key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join the columns named in `defaults` from `table`, which must be unique on `join_key`.

    All rows are preserved. The default is used for null or unmatched keys and for null values.
    """
    joined = df.join(
        broadcast_if_small(table.select(join_key, *defaults)), join_key, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Inner or left join on same-named columns, using null-safe equality if `null_safe`."""
    if not null_safe:
        return left.join(right, list(key), how)
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with distinct column names into one row, without a cross join."""
    unioned = union_by_name(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
