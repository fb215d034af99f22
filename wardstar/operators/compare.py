"""Compare tables by content, regardless of row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64

from wardstar.operators.joins import is_small, join_on, union_by_name
from wardstar.operators.skew import repartition_for_grouping

# Number of key hash buckets used in the first pass when comparing two large tables.
DIGEST_BUCKETS = 2**10


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after its keyword."""
    counts = (
        df.selectExpr("count(*)").scalar().alias(name) for name, df in tables.items()
    )
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1, numPartitions=1).select(*counts)


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that checksums `columns` over all rows in a group.

    Row hashes are summed, so each task partially aggregates to one number per group and duplicate
    rows do not cancel out. The checksum detects accidental changes but is not tamper-proof.
    """
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null indicators.
    row_hash = f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
    return expr(
        f"md5(concat_ws(':', count(*), sum(CAST({row_hash} AS decimal(38,0)))))"
    )


def row_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of `columns` as two 64-bit expressions, keyed by column name."""
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return {
        f"_digest_{salt}": expr(f"xxhash64({salt}, {hash_args})") for salt in (1, 2)
    }


def anti_join_by_digest(
    df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Anti join two tables that are expected to be nearly identical.

    Each task sums its row digests by hash bucket. Only rows in buckets whose totals differ
    between the tables are then shuffled and joined.
    """
    if is_small(existing_df):
        return join_on(
            df, existing_df.select(*key), key, "left_anti", null_safe=null_safe
        )
    existing_df = existing_df if null_safe else existing_df.dropna(subset=list(key))
    # Spark reuses the shuffles upstream of `df` only if both passes have the same columns and
    # filters. Use a bitmask because modulo is nullable and would add a filter to one pass.
    bucket = xxhash64(*key).bitwiseAND(DIGEST_BUCKETS - 1)
    digest = row_digest([name for name in df.columns if name in existing_df.columns])
    digest_parts = [
        part
        for name in digest
        for part in (f"shiftright({name}, 32)", f"{name} % {2**31}")
    ]
    bucket_checksum = expr(
        f"array(count(*), {', '.join(f'sum({part})' for part in digest_parts)}) AS _total"
    )
    left_checksums, right_checksums = (
        side.withColumns(digest).groupBy(bucket.alias("_bucket")).agg(bucket_checksum)
        for side in (df, existing_df)
    )
    mismatched_buckets = broadcast(
        left_checksums.join(
            right_checksums, left_checksums.columns, "left_anti"
        ).select("_bucket")
    )
    candidates, existing_keys = (
        side.join(mismatched_buckets, bucket == col("_bucket")).drop("_bucket")
        for side in (df, existing_df.select(*key, lit(True).alias("_present")))
    )
    # Use a left join because Spark would push an anti join below the bucket filter.
    joined_df = join_on(
        candidates, existing_keys.hint("merge"), key, "left", null_safe=null_safe
    )
    return joined_df.filter("_present IS NULL").drop("_present")


def count_occurrences(
    left: DataFrame, right: DataFrame, count_columns: tuple[str, str]
) -> DataFrame:
    """Count how often each distinct row occurs in each table, using null-safe equality."""
    if left.dtypes != right.dtypes:
        raise ValueError(f"cannot compare {left.dtypes} with {right.dtypes}")
    tagged_dfs = (
        side.withColumn(name, lit(1))
        for side, name in zip((left, right), count_columns)
    )
    return (
        union_by_name(tagged_dfs)
        .groupBy(*left.columns)
        .agg(*(count(name).alias(name) for name in count_columns))
    )


def profile_key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness metrics for `key`, treating null as a regular value."""
    key_counts = (
        repartition_for_grouping(df, key[0])
        .groupBy(*key)
        .agg(count("*").alias("copies"))
    )
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(max(copies), 0) AS max_rows_per_key",
    )


def find_duplicate_groups(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return `first_id`, `last_id` and `copies` for each group of duplicates on `columns`."""
    groups = df.groupBy(*columns).agg(
        F.min(row_id).alias("first_id"),
        F.max(row_id).alias("last_id"),
        count("*").alias("copies"),
    )
    return groups.filter("copies > 1").drop(*columns)
