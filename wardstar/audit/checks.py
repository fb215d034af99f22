"""Shared audit helpers. Check results have `check_name`, `actual`, `expected` and `passed`."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.spec import Tables, TableSpec
from wardstar.operators.joins import merge_single_rows
from wardstar.sources.extracts import Extracts
from wardstar.sources.store import Transaction
from wardstar.warehouse.build import ensure_warehouse_loaded
from wardstar.warehouse.load import Warehouse
from wardstar.warehouse.star import StarSchema

logger = logging.getLogger(__name__)

# Wide enough for any count or monetary total, so that both can share a column.
AMOUNT_TYPE = "decimal(38,2)"


def evaluate_checks(
    metrics: Sequence[DataFrame],
    checks: Mapping[str, tuple[str | int, str | int]],
    value_type: str = "bigint",
) -> DataFrame:
    """Evaluate `checks` against the single-row `metrics` DataFrames, returning one row per check.

    Each check is an (actual, expected) pair of numbers or SQL expressions over the metric columns.
    The comparison is null-safe: two nulls pass, while a null and a number fail.
    """
    stack_args = ", ".join(
        f"'{name}', CAST({actual} AS {value_type}), CAST({expected} AS {value_type})"
        for name, (actual, expected) in checks.items()
    )
    return (
        merge_single_rows(*metrics)
        .selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (check_name, actual, expected)"
        )
        .selectExpr("*", "actual <=> expected AS passed")
    )


def write_check_results(
    transaction: Transaction, name: str, checks: DataFrame
) -> DataFrame:
    """Write `checks` as the table `name`, log each failure, and return the table."""
    results = transaction.replace(name, checks)
    for check_name, actual, expected, _ in results.filter("NOT passed").collect():
        logger.warning("%s: %s is %s, expected %s", name, check_name, actual, expected)
    return results


def get_audit_warehouse(
    spark: SparkSession, src: Tables, location: str | None, *tables: TableSpec
) -> Warehouse:
    """Open the warehouse at `location` as is, or load `tables` into a new one if it is not set."""
    return (
        Warehouse(spark, location)
        if location
        else ensure_warehouse_loaded(spark, src, None, *tables)
    )


def load_star_and_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *tables: TableSpec
) -> tuple[StarSchema, Tables]:
    """Return the star schema and the source tables to reconcile it with."""
    src = Extracts(spark, source_dir)
    return get_audit_warehouse(spark, src, warehouse_dir, *tables).star(), src
