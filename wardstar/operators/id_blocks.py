"""Check id uniqueness and membership in large tables while shuffling only a few bytes per id.

Ids with the same high bits form a block, which is shuffled as one row with an array of their low
bits. Results are exact for any ids. The denser the ids, the less data is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, isnotnull

from wardstar.operators.joins import is_small, union_by_name
from wardstar.operators.skew import estimate_key_sizes

LOW_BITS = 15
# Number of rows a task packs at a time, regardless of input file size.
CHUNK_ROWS = 1_000_000
# Block size is unbounded for two-column keys, so packing is skipped above this limit.
MAX_BLOCK_ROWS = 200_000


def has_many_ids(df: DataFrame, *columns: str) -> bool:
    """Check whether all `columns` are bigint and `df` is large enough to benefit from packing."""
    return all((name, "bigint") in df.dtypes for name in columns) and not is_small(df)


def _split_keys(df: DataFrame, first: str, second: str | None = None) -> DataFrame:
    """Split each key into its `_block` and `_low` bits, keeping only 20 bits of a `second` id."""
    if second is None:
        shift_bits = LOW_BITS
        low_expr = f"smallint({first} & {2**LOW_BITS - 1})"
    else:
        shift_bits = 12
        low_expr = (
            f"int((({first} & 4095) - 2048) * {2**20} + ({second} & {2**20 - 1}))"
        )
    return df.selectExpr(
        f"shiftright({first}, {shift_bits}) AS _block", f"{low_expr} AS _low"
    )


def _pack_blocks(keys: DataFrame) -> DataFrame:
    """Aggregate each chunk of split `keys` by `_block` into distinct `_lows` and a `_rows` count."""

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(chunk).group_by("_block", use_threads=False)
        aggregated = groups.aggregate([("_low", "distinct"), ([], "count_all")])
        projected = aggregated.select(["_block", "_low_distinct", "count_all"])
        return projected.rename_columns(["_block", "_lows", "_rows"]).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, buffered_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= CHUNK_ROWS:
                yield from aggregate_chunk(chunk)
                chunk, buffered_rows = [], 0
        if buffered_rows:
            yield from aggregate_chunk(chunk)

    low_type = dict(keys.dtypes)["_low"]
    return keys.mapInArrow(
        pack_partition, f"_block bigint, _lows array<{low_type}>, _rows bigint"
    )


def is_proven_unique(df: DataFrame, key: Sequence[str]) -> bool:
    """Return True only if `key` is unique. False is inconclusive: fall back to counting per key.

    The check runs only on large tables with a key of one or two bigint columns.
    """
    if len(key) > 2 or not has_many_ids(df, *key):
        return False
    keys = _split_keys(df, *key)
    if len(key) == 2:
        block_sizes = estimate_key_sizes(keys, "_block", MAX_BLOCK_ROWS // 2)
        if block_sizes.largest > MAX_BLOCK_ROWS:
            return False
    duplicate_count = expr(
        "sum(_rows) - size(array_distinct(flatten(collect_list(_lows)))) AS repeats"
    )
    blocks = (
        _pack_blocks(keys).repartition("_block").groupBy("_block").agg(duplicate_count)
    )
    return blocks.filter("repeats > 0").count() == 0


def find_missing_ids(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null ids in `column` that are in `df` but not in `reference_df`."""
    packed_dfs = (
        _pack_blocks(
            _split_keys(side.filter(isnotnull(column)), column)
        ).withColumnRenamed("_lows", name)
        for side, name in ((df, "_used"), (reference_df, "_listed"))
    )
    missing_low_bits = expr(
        "array_except(flatten(collect_list(_used)), flatten(collect_list(_listed)))"
    )
    blocks = (
        union_by_name(packed_dfs)
        .repartition("_block")
        .groupBy("_block")
        .agg(missing_low_bits.alias("_lost"))
    )
    missing_ids = blocks.select("_block", explode("_lost").alias("_low"))
    return missing_ids.selectExpr(f"shiftleft(_block, {LOW_BITS}) + _low AS {column}")
