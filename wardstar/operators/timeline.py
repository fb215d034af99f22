"""Ordered window operations that stay parallel under heavy key skew.

A window sends all rows of a key to one task. A `Timeline` splits each skewed key into contiguous
slices and runs the window within each. A slice is padded with a few neighboring rows and one row
with the prefix sum of earlier slices, so the result matches that of a regular window.

Sampling only determines the slice boundaries; every row is processed regardless. Without skewed
keys, a `Timeline` is a regular window: one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wardstar.operators.joins import join_on, union_by_name
from wardstar.operators.skew import (
    TASK_ROWS,
    estimate_key_sizes,
    estimate_largest_keys,
    sampling_rate,
)

MIN_SLICE_ROWS_SETTING = "spark.wardstar.minSliceRows"
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 16
# Limits the size of the slice boundary table, which is broadcast.
MAX_SLICES = 100_000
# Keys outside the top N hold too small a share of the rows to cause stragglers.
MAX_SKEWED_KEYS = 1_000


def find_skewed_keys(df: DataFrame, by: str) -> tuple[int, list[object]]:
    """Return the estimated row count and the keys skewed enough to slice, possibly with null."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    total, sizes = estimate_largest_keys(df, by, min_rows, MAX_SKEWED_KEYS)
    threshold = max(2 * min_rows, min(total / partitions / 2, TASK_ROWS / 10))
    return total, [key for key, size in sizes.items() if size > threshold]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `by` and ordered by `order`, ascending with nulls first."""

    _rows: DataFrame
    by: str
    order: Sequence[str]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: str,
        order: Sequence[str],
        *,
        among: str = "true",
        look_back: int = 0,
        look_ahead: int = 0,
        summed: str | None = None,
        sized_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline, slicing skewed keys. `df` is read repeatedly, so stage it if costly.

        The keyword arguments declare what later steps need from other slices: how many rows
        matching `among` they look back or ahead, and which column they sum. Rows with equal
        `order` share a slice, so end the order with an id as a tiebreaker. Skew is estimated
        from `sized_like`, if given, as a cheaper proxy for `df`.
        """
        bounds = _SliceBoundaries.find(
            df, by, order, df if sized_like is None else sized_like
        )
        if bounds is None:
            return cls(df, by, order)
        eligible = bounds.assign_slices(df.filter(among), "inner")
        padding = [
            _slice_boundary_rows(eligible, by, order, count, ahead=ahead).drop(
                *([summed] if summed else [])
            )
            for count, ahead in ((look_back, False), (look_ahead, True))
            if count
        ]
        if summed:
            padding.append(_slice_prefix_sums(eligible, by, summed))
        flagged = (part.withColumn("_borrowed", lit(True)) for part in padding)
        sliced = union_by_name([bounds.assign_slices(df, "left"), *flagged]).drop(
            "_last_slice"
        )
        return cls(sliced, by, order, is_sliced=True)

    @property
    def rows(self) -> DataFrame:
        if not self.is_sliced:
            return self._rows
        return self._rows.filter("_borrowed IS NULL").drop("_borrowed", "_slice")

    def previous(self, **values: Column) -> Timeline:
        """Add a column per expression with its last non-null value before the current row."""
        return self._running(_last_non_null, values, descending=False)

    def following(self, **values: Column) -> Timeline:
        """Add a column per expression with its first non-null value after the current row."""
        return self._running(_last_non_null, values, descending=True)

    def total_before(self, name: str, summed: str) -> Timeline:
        """Add column `name` with the running total of `summed` over preceding rows, or 0."""
        timeline = self._running(F.sum, {name: col(summed)}, descending=False)
        return replace(timeline, _rows=timeline._rows.fillna({name: 0}))

    def _running(
        self,
        agg_func: Callable[[Column], Column],
        values: Mapping[str, Column],
        *,
        descending: bool,
    ) -> Timeline:
        # An expanding frame is linear in partition size; an unbounded following one is quadratic.
        # Look-ahead therefore reverses the sort order instead.
        keys = [self.by, "_slice"] if self.is_sliced else [self.by]
        window = _window(keys, self.order, descending).rowsBetween(
            Window.unboundedPreceding, -1
        )
        aggregates = {
            name: agg_func(value).over(window) for name, value in values.items()
        }
        return replace(self, _rows=self._rows.withColumns(aggregates))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _window(
    keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(desc if descending else asc, order))


def _replicate_to_slices(
    df: DataFrame, first_slice: Column, last_slice: Column
) -> DataFrame:
    """Replicate each row to every slice from `first_slice` to `last_slice`, inclusive."""
    slices = when(first_slice <= last_slice, sequence(first_slice, last_slice))
    return df.withColumn("_slice", slices).withColumn("_slice", explode("_slice"))


def _slice_boundary_rows(
    df: DataFrame, by: str, order: Sequence[str], count: int, *, ahead: bool
) -> DataFrame:
    """Return the `count` nearest rows after each slice if `ahead`, otherwise before it."""
    rank = row_number().over(_window([by, "_slice"], order, descending=not ahead))
    edge_rows = df.withColumn("_rank", rank).filter(f"_rank <= {count}").drop("_rank")
    # A row is needed up to the slice where `count` closer rows supersede it.
    stop_slice = lag("_slice", count).over(_window([by], order, descending=not ahead))
    if ahead:
        return _replicate_to_slices(
            edge_rows, zeroifnull(stop_slice), col("_slice") - 1
        )
    return _replicate_to_slices(
        edge_rows, col("_slice") + 1, coalesce(stop_slice, "_last_slice")
    )


def _slice_prefix_sums(df: DataFrame, by: str, summed: str) -> DataFrame:
    """Return a row per slice with the sum of all earlier slices. Its null sort key sorts first."""
    slice_totals = df.groupBy(by, "_slice", "_last_slice").agg(
        F.sum(summed).alias(summed)
    )
    window = _window([by], ["_slice"])
    running_totals = slice_totals.withColumn(summed, F.sum(summed).over(window))
    stop_slice = coalesce(lead("_slice").over(window), "_last_slice")
    return _replicate_to_slices(running_totals, col("_slice") + 1, stop_slice)


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted slice start positions for each skewed key."""

    table: DataFrame
    by: str
    order: Sequence[str]
    most: int

    @classmethod
    def find(
        cls, df: DataFrame, by: str, order: Sequence[str], sizing_df: DataFrame
    ) -> _SliceBoundaries | None:
        """Sample boundaries; None unless a key exceeds two slices and half a shuffle partition."""
        spark = df.sparkSession
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        sizes = estimate_key_sizes(sizing_df, by, resolution=min_rows)
        if sizes.largest <= max(2 * min_rows, sizes.total / partitions / 2):
            return None
        slice_rows = max(
            min_rows, sizes.total // min(partitions * SLICES_PER_PARTITION, MAX_SLICES)
        )
        rate = sampling_rate(slice_rows)
        bounds_df = (
            df.select(by, *order)
            .sample(rate, seed=0)
            .withColumn("_rank", row_number().over(_window([by], order)))
            .filter(f"_rank % {round(slice_rows * rate)} = 0")
            .groupBy(by)
            .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
        )
        # Collect the boundaries so that slicing is deterministic across later reads and retries.
        collected = bounds_df.toArrow()
        if not collected.num_rows:
            return None
        max_boundaries = max(map(len, collected["_cuts"]))
        return cls(
            spark.createDataFrame(collected, bounds_df.schema),
            by,
            order,
            max_boundaries,
        )

    def assign_slices(self, df: DataFrame, how: str) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, using binary search."""
        df = join_on(df, broadcast(self.table), [self.by], how, null_safe=True)
        position = (
            f"CASE WHEN _cuts IS NOT NULL THEN struct({', '.join(self.order)}) END"
        )
        df = df.selectExpr(
            "*", f"{position} _position", "0 _slice", "size(_cuts) _last_slice"
        )
        for bit in reversed(range(self.most.bit_length())):
            candidate = f"_slice + {2**bit}"
            can_advance = f"try_element_at(_cuts, {candidate}) <= _position"
            df = df.withColumn(
                "_slice", expr(f"if({can_advance}, {candidate}, _slice)")
            )
        return df.drop("_cuts", "_position")
