"""Build small DataFrames from literals: reference data, Unknown members and log entries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from wardstar.model.spec import Field


def inline_rows(
    spark: SparkSession, fields: Sequence[Field], rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame from `rows` with the schema in `fields`. Missing values become null.

    The rows are embedded in the query plan as a single literal. Unlike with `createDataFrame`,
    Spark knows that the data is small and does not start a Python worker to read it.
    """
    row_schema = ", ".join(f"{field.name} {field.type}" for field in fields)
    json_literal = lit(json.dumps(list(rows), default=str))
    parsed = from_json(
        json_literal, f"array<struct<{row_schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
