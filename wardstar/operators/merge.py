"""Deduplicate a batch by key and compute the rows to merge into a target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, max_by, min_by, struct
from pyspark.sql.types import AtomicType

from wardstar.model.spec import TableSpec
from wardstar.operators.compare import row_digest, anti_join_by_digest
from wardstar.operators.joins import is_small, join_on, union_by_name
from wardstar.operators.keys import (
    assign_surrogate_keys,
    max_surrogate_key,
    assert_unique_key,
)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, sorted by `order`."""
    return _pick_per_key(df, key, order, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by `order`."""
    return _pick_per_key(df, key, order, max_by)


def _pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregate lets each task reduce a hot key to one row before the shuffle.
    values = struct(*(name for name in df.columns if name not in key))
    deduped = df.groupBy(*key).agg(agg_func(values, struct(*order)).alias("_picked"))
    return deduped.select(
        *(name if name in key else f"_picked.{name}" for name in df.columns)
    )


def matching_rows(
    target_df: DataFrame, batch_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target rows whose key is in the staged `batch_df`.

    Spark cannot broadcast the preserved side of an outer or anti join, so joining a small batch
    directly to a large table would shuffle the table. Pre-filtering it only requires a scan.
    """
    keys = batch_df.select(*spec.key)
    return join_on(target_df, keys, spec.key, "left_semi", null_safe=spec.nullable_key)


def filter_newer_rows(
    latest_df: DataFrame, target_df: DataFrame, spec: TableSpec, order: Sequence[str]
) -> DataFrame:
    """Return the rows that have a new key or are later by `order` than the matching target row."""
    version = struct(*order)
    applied_versions = target_df.select(*spec.key, version.alias("_applied"))
    joined = latest_df.join(applied_versions, list(spec.key), "left")
    return joined.filter(isnull("_applied") | (version > col("_applied"))).drop(
        "_applied"
    )


@dataclass(frozen=True)
class MergeBatch:
    """A batch to merge into the target table `stored`, which is None if it does not exist yet.

    Each merge strategy returns only the rows to write, so write cost scales with the size of the
    change. `counterparts`, if given, limits the comparison to the target rows that may share a
    key with `incoming`. `highest` is the maximum surrogate key in use, if it is known without
    a scan.
    """

    spec: TableSpec
    stored: DataFrame | None
    incoming: DataFrame
    counterparts: DataFrame | None = None
    highest: Column | None = None

    def upserted(self) -> DataFrame:
        """Return new and changed rows, preserving existing surrogate keys.

        Nulls overwrite existing values, and a duplicate key fails the job. When comparing against
        an entire large table, a 128-bit digest of each row is shuffled instead of its columns.
        """
        key = self.spec.key
        sk_cols = [self.spec.surrogate] if self.spec.surrogate else []
        if self.stored is None:
            return self._with_keys(
                self.incoming if sk_cols else assert_unique_key(self.incoming, key)
            )
        content = self._content(self.incoming.drop(*key, *sk_cols))
        existing = self._counterparts().select(*key, *sk_cols, content.alias("_stored"))
        joined = self._join(
            assert_unique_key(self.incoming.drop(*sk_cols), key), existing, "left"
        )
        return self._with_keys(
            joined.filter(~equal_null(content, "_stored")).drop("_stored")
        )

    def missing(self) -> DataFrame:
        """Return rows whose key is not in the target. Deduplicate with `first_per_key` first."""
        if self.stored is None:
            return self._with_keys(self.incoming)
        key = self.spec.key
        null_safe = self.spec.nullable_key
        if self.counterparts is None:
            new_rows = anti_join_by_digest(
                self.incoming, self.stored, key, null_safe=null_safe
            )
            return self._with_keys(new_rows)
        existing_keys = self.counterparts.select(*key)
        return self._with_keys(self._join(self.incoming, existing_keys, "left_anti"))

    def accumulated(self) -> DataFrame:
        """Return updated totals for the incoming keys. All non-key columns must be additive."""
        if self.stored is None:
            return self.incoming
        measures = (name for name in self.incoming.columns if name not in self.spec.key)
        unioned = union_by_name([self._counterparts(), self.incoming])
        return unioned.groupBy(*self.spec.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def _content(self, values_df: DataFrame) -> Column:
        """Build the change detection struct from the columns of `values_df` or their digest."""
        # The hash ignores nulls within nested values.
        is_flat = all(
            isinstance(field.dataType, AtomicType) for field in values_df.schema
        )
        is_wide = len(values_df.columns) > 3
        if (
            self.counterparts is None
            and is_flat
            and is_wide
            and not is_small(self.stored)
        ):
            digest_parts = row_digest(values_df.columns)
            return struct(*(part.alias(name) for name, part in digest_parts.items()))
        return struct(*values_df.columns)

    def _counterparts(self) -> DataFrame:
        return self.stored if self.counterparts is None else self.counterparts

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return join_on(
            left, right, self.spec.key, how, null_safe=self.spec.nullable_key
        )

    def _with_keys(self, df: DataFrame) -> DataFrame:
        if (surrogate := self.spec.surrogate) is None:
            return df
        max_key = (
            max_surrogate_key(self.stored, surrogate)
            if self.highest is None
            else self.highest
        )
        return assign_surrogate_keys(df, self.spec.key, surrogate, max_key)
