"""Apply the schema and validate the constraints declared by a `TableSpec`.

Rules are named `<column>_<kind>`, where the kind is `not_null`, `unique`, `listed` (foreign key)
or `length`. As in SQL, null violates only `not_null`.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
)

from wardstar.functions.text import matching_condition_names
from wardstar.model.spec import Field, Tables, TableSpec
from wardstar.operators.id_blocks import (
    has_many_ids,
    is_proven_unique,
    find_missing_ids,
)
from wardstar.operators.joins import is_small, join_on, union_by_name
from wardstar.operators.skew import repartition_for_grouping


class ConstraintViolation(ValueError):
    """Raised when rows violate constraints. `counts` maps `table.rule` to its invalid row count."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        super().__init__(
            ", ".join(f"{rule}: {count} rows" for rule, count in sorted(counts.items()))
        )
        self.counts = dict(counts)


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast `fields` in order, filling in defaults and computing generated columns."""
    existing_columns = set(df.columns)
    defaults = {
        field.name: lit(field.default)
        for field in fields
        if field.name not in existing_columns and not field.generated
    }
    return (df.withColumns(defaults) if defaults else df).selectExpr(
        *(
            f"CAST({field.generated or field.name} AS {field.type}) {field.name}"
            for field in fields
        )
    )


def not_null_violations(spec: TableSpec) -> dict[str, Column]:
    """Return a violation condition for each required column, keyed by rule name."""
    required_columns = (field.name for field in spec.fields if field.required)
    return {f"{name}_not_null": isnull(name) for name in required_columns}


def length_violations(spec: TableSpec) -> dict[str, Column]:
    """Return a violation condition for each length limit, in code points without trimming."""
    return {
        f"{field.name}_length": length(field.name) > field.max_length
        for field in spec.fields
        if field.max_length is not None
    }


def find_invalid_rows(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return rows matching any violation condition, with all violated rules in `broken_rules`."""
    invalid_df = df.filter(reduce(operator.or_, conditions.values(), lit(False)))
    return invalid_df.withColumn("broken_rules", matching_condition_names(conditions))


def offending_rows(df: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule in `rule_name`."""
    violations_by_rule = {
        rule: _find_orphans(df, parent_keys, column)
        for rule, column, parent_keys in _iter_foreign_keys(spec, parents)
    }
    for rule, columns, duplicates in _find_duplicate_keys(df, spec):
        # Duplicates are rare, and fetching their rows would shuffle the table a second time.
        if not duplicates.isEmpty():
            duplicate_keys = duplicates.select(*columns)
            violations_by_rule[rule] = join_on(
                df, duplicate_keys, columns, "left_semi", null_safe=spec.nullable_key
            )
    return union_by_name(
        [
            _explode_violations(
                df, not_null_violations(spec) | length_violations(spec)
            ),
            *_tag_with_rule_name(violations_by_rule),
        ]
    )


def count_violations(
    df: DataFrame, spec: TableSpec, parents: Tables, *, expect_none: bool = False
) -> DataFrame:
    """Return one row per violated rule, with its `rule_name` and `offending_rows` count.

    A single scan checks all required columns, lengths and foreign keys to small tables. Only
    unique keys and foreign keys to large tables need a separate pass, over just their columns.
    With `expect_none`, those foreign keys are first checked as packed id blocks, and violations
    are counted only if that check finds any.
    """
    violations_by_rule = {
        rule: duplicates.select("_rows")
        for rule, _, duplicates in _find_duplicate_keys(df, spec)
    }
    conditions = not_null_violations(spec) | length_violations(spec)
    flagged_df = df
    for rule, column, parent_keys in _iter_foreign_keys(spec, parents):
        if is_small(parent_keys):
            # Alias the outer column, or its name would resolve to the parent's column.
            matching_keys = broadcast(parent_keys).filter(
                col(column) == col(rule).outer()
            )
            flagged_df = flagged_df.withColumn(rule, col(column)).withColumn(
                rule, matching_keys.exists()
            )
            conditions[rule] = isnotnull(column) & ~col(rule)
        elif not (expect_none and _is_proven_subset(df, parent_keys, column)):
            # The join may shuffle, so pre-aggregate to one row per foreign key value.
            violations_by_rule[rule] = _find_orphans(
                _count_by(df, [column]), parent_keys, column
            ).select("_rows")
    row_violations = _explode_violations(flagged_df, conditions).selectExpr(
        "rule_name", "1 AS _rows"
    )
    all_violations = union_by_name(
        [row_violations, *_tag_with_rule_name(violations_by_rule)]
    )
    return all_violations.groupBy("rule_name").agg(
        F.sum("_rows").alias("offending_rows")
    )


def _tag_with_rule_name(
    violations_by_rule: Mapping[str, DataFrame],
) -> Iterator[DataFrame]:
    return (
        df.withColumn("rule_name", lit(rule)) for rule, df in violations_by_rule.items()
    )


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("_rows"))


def _explode_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    invalid_df = find_invalid_rows(df, conditions)
    return invalid_df.withColumn("rule_name", explode("broken_rules")).drop(
        "broken_rules"
    )


def _iter_foreign_keys(
    spec: TableSpec, parents: Tables
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield the rule name, column name and parent keys for each foreign key."""
    for field in spec.fields:
        if parent := field.references:
            parent_keys = parents[parent.name].selectExpr(
                f"{parent.id_column} AS {field.name}"
            )
            yield f"{field.name}_listed", field.name, parent_keys


def _is_proven_subset(df: DataFrame, parent_keys: DataFrame, on: str) -> bool:
    """Return True only if all non-null `on` values have a parent. Both sides must have many ids."""
    should_pack = has_many_ids(df, on) and has_many_ids(parent_keys, on)
    return should_pack and find_missing_ids(df, parent_keys, on).count() == 0


def _find_orphans(df: DataFrame, parent_keys: DataFrame, on: str) -> DataFrame:
    """Return rows whose non-null `on` has no parent key. Shuffles only if both sides are large."""
    df = df.filter(isnotnull(on))
    if is_small(parent_keys):
        parent_keys = broadcast(parent_keys)
    elif is_small(df):
        parent_keys = parent_keys.join(broadcast(df.select(on)), on, "left_semi")
    else:
        # Force a sort-merge join: Spark badly underestimates one column of a well-compressed table.
        parent_keys = parent_keys.hint("merge")
    return df.join(parent_keys, on, "left_anti")


def _find_duplicate_keys(
    df: DataFrame, spec: TableSpec
) -> Iterator[tuple[str, Sequence[str], DataFrame]]:
    """Yield the rule name, columns and duplicate values of each unique key that may be violated."""
    single_column_keys = [(field.name,) for field in spec.fields if field.unique]
    for columns in (spec.key, *single_column_keys):
        include_nulls = columns == spec.key and spec.nullable_key
        candidates = df if include_nulls else df.dropna(subset=list(columns))
        if is_proven_unique(candidates, columns):
            continue
        key_counts = _count_by(
            repartition_for_grouping(candidates, columns[0]), columns
        )
        yield f"{'_'.join(columns)}_unique", columns, key_counts.filter("_rows > 1")
