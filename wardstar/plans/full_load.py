"""Nightly full load that builds and publishes the star schema from the ten source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.rules import BusinessRules
from wardstar.model.spec import Tables
from wardstar.model.star_tables import SOURCE_BY_TABLE, STAR_TABLES
from wardstar.operators.compare import count_rows
from wardstar.sources.extracts import open_sources
from wardstar.warehouse.build import run_full_load
from wardstar.warehouse.load import Warehouse
from wardstar.warehouse.star import StarSchema


def table_sizes(star: StarSchema, src: Tables) -> DataFrame:
    """Return the row counts of each warehouse table and its source table."""
    targets = {spec.name: star[spec.name] for spec in STAR_TABLES}
    sources = {name: src[name] for name in SOURCE_BY_TABLE.values()}
    stack_args = ", ".join(
        f"'{name}', {SOURCE_BY_TABLE.get(name, 'bigint(NULL)')}, {name}"
        for name in targets
    )
    return count_rows(**targets, **sources).selectExpr(
        f"stack({len(targets)}, {stack_args}) AS (table_name, source_rows, row_count)"
    )


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    extracted_at: datetime | None = None,
    rules: BusinessRules | None = None,
) -> DataFrame:
    """Run the nightly load and return the row count of every published table."""
    src = open_sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return table_sizes(
        run_full_load(warehouse, src, extracted_at=extracted_at, rules=rules), src
    )
