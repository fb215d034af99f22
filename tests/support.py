"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardstar.model.source_tables import EXTRACTS, CHANGE_FEEDS

SPECS = {spec.name: spec for spec in (*EXTRACTS, *CHANGE_FEEDS)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

Rows = Sequence[Sequence[object]]


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    fields = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_extracts(parent_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all extracts and change feeds to a new directory. Omitted tables are written empty."""
    source_dir = parent_dir / f"extracts-{uuid4().hex[:8]}"
    for name in SPECS:
        append_source_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def append_source_file(source_dir: Path | str, name: str, rows: Rows) -> None:
    """Append one Parquet file to a source table."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore hidden files, so write one and rename it to prevent partial reads.
    hidden_path = table_dir / f".{uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(SPECS[name].schema, rows), hidden_path)
    hidden_path.rename(table_dir / hidden_path.name[1:])


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def row_multiset(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Count rows for order-insensitive comparison, rounding doubles to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def index_by_first_column(df: DataFrame) -> dict:
    collected = df.collect()
    rows_by_key = {row[0]: row for row in collected}
    assert len(rows_by_key) == len(collected), "the first column repeats"
    return rows_by_key


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over a directory of extracts and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def collect_actual_and_expected(
    actual_df: DataFrame, source_dir: str, sql: str
) -> tuple[Counter, Counter]:
    """Collect both results using the query's columns. Extra columns must be surrogate keys or checksums."""
    columns, expected = run_sql(source_dir, sql)
    for name in set(actual_df.columns) - set(columns):
        assert name.endswith(("_key", "_sk")) or name.startswith("checksum"), name
    return row_multiset(actual_df.select(*columns)), row_multiset(expected)


def assert_matches_sql(actual_df: DataFrame, source_dir: str, sql: str) -> None:
    actual, expected = collect_actual_and_expected(actual_df, source_dir, sql)
    assert actual == expected


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
