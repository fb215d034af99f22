"""Group aggregates and next-row lookups that never load a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    explode,
    get,
    inline,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

# Salting spreads the rows of one key over at most this many tasks.
SALT_BUCKETS = 1024
RANGES_PER_PARTITION = 8
SAMPLED_IDS_PER_RANGE = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal without a JVM call per element."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def salt_bucket(salt_col: str) -> Column:
    return pmod(xxhash64(salt_col), lit(SALT_BUCKETS)).cast("short")


def with_group_totals(
    df: DataFrame, key: str, salt_col: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null `key`.

    Aggregates are combined map-side and joined back on `key` and a salt derived from `salt_col`.
    They are replicated only to salt buckets where the group has rows, so hot keys are split
    without replicating rare ones. `df` is read twice.
    """
    salted = df.withColumn("_lane", salt_bucket(salt_col))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    totals = salted.groupBy(key).agg(*agg_exprs, collect_set("_lane").alias("_lane"))
    return salted.join(
        totals.withColumn("_lane", explode("_lane")), [key, "_lane"]
    ).drop("_lane")


def _sample_range_bounds(docs: DataFrame) -> list[int]:
    """Sample lower bounds for id ranges of similar size. The first bound is the minimum id."""
    ids = docs.select("doc_id").dropna()
    sample_size = (
        shuffle_partitions(docs.sparkSession)
        * RANGES_PER_PARTITION
        * SAMPLED_IDS_PER_RANGE
    )
    count, min_id = ids.agg(F.count("*"), F.min("doc_id")).first()
    sample_df = ids.filter(
        xxhash64("doc_id") % (count // sample_size + 1) == 0
    ).distinct()
    sampled_ids = sorted(row.doc_id for row in sample_df.collect())
    return sorted({min_id or 0, *sampled_ids[::SAMPLED_IDS_PER_RANGE]})


def _range_index(bounds: list[int]) -> Column:
    """Binary-search for the index of the last bound <= `doc_id`. Null ids map to 0."""
    bounds_array = long_array(bounds)
    steps = array(*(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))))

    def search_step(idx: Column, step: Column) -> Column:
        return when(
            get(bounds_array, idx + step) <= col("doc_id"), idx + step
        ).otherwise(idx)

    return aggregate(steps, lit(0), search_step)


def with_next_document(
    docs: DataFrame, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Return `doc_id`, `text` and `derived_cols`, plus the next document's values in `next`.

    Documents are ordered by id, then text, and the last one wraps around to the smallest id. Null
    ids sort first and are skipped by the wraparound; if all ids are null, the last row's `next` is
    null. Each id range also receives a copy of the rows at the next range's lower bound, so texts
    are shuffled only once. `derived_cols` is computed after that shuffle.
    """
    bounds = _sample_range_bounds(docs)
    range_id = col("_home")
    primary = struct(range_id.alias("_range"), lit(False).alias("_guest"))
    previous_range_id = pmod(range_id - 1, lit(len(bounds)))
    replica = struct(previous_range_id.alias("_range"), lit(True).alias("_guest"))
    is_range_start = get(long_array(bounds), range_id) == col("doc_id")
    assignments = when(is_range_start, array(primary, replica)).otherwise(
        array(primary)
    )
    sort_cols = ["_guest", "doc_id", "text"]
    next_doc = lead(struct("doc_id", "text", *derived_cols))
    return (
        docs.select("doc_id", "text", _range_index(bounds).alias("_home"))
        .select("doc_id", "text", inline(assignments))
        .repartition("_range")
        .sortWithinPartitions("_range", *sort_cols)
        .withColumns(dict(derived_cols))
        .withColumn(
            "next", next_doc.over(Window.partitionBy("_range").orderBy(*sort_cols))
        )
        .filter(~col("_guest"))
        .drop("_range", "_guest")
    )
