"""Revenue totals by month and specialty, maintained incrementally from the encounter fact table.

Each encounter's posting is stored. When any job rewrites its fact row, the old posting is reversed
and the new one added, so revenue moves to the current month and specialty without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardstar.functions.numbers import MONEY_TOTAL_TYPE
from wardstar.model.spec import Field, TableSpec
from wardstar.model.star_tables import DIM_SPECIALTY
from wardstar.operators.joins import union_by_name
from wardstar.warehouse.star import StarSchema, admit_month

POSTED_REVENUE = TableSpec(
    "posted_revenue",
    (
        Field("month", "date", required=True),
        Field("specialty_id", "bigint", required=True),
        Field("billed_encounters", "bigint", required=True),
        Field("claim_count", "bigint", required=True),
        Field("total_claimed", MONEY_TOTAL_TYPE, required=True),
        Field("total_allowed", MONEY_TOTAL_TYPE, required=True),
    ),
    key=("month", "specialty_id"),
)
POSTED_ENCOUNTERS = TableSpec(
    "booked_visits",
    (Field("encounter_id", "bigint", required=True), *POSTED_REVENUE.fields),
    key=("encounter_id",),
    cluster_by="encounter_id",
)

_MEASURE_COLUMNS = POSTED_REVENUE.columns[len(POSTED_REVENUE.key) :]


def build_postings(star: StarSchema, facts: DataFrame) -> DataFrame:
    """Return each fact's revenue contribution as a `POSTED_ENCOUNTERS` row."""
    postings = facts.select(
        "encounter_id",
        admit_month(),
        "specialty_key",
        expr("int(claim_count > 0) AS billed_encounters"),
        "claim_count",
        col("total_claim_amount").alias("total_claimed"),
        col("total_allowed_amount").alias("total_allowed"),
    )
    return star.label(postings, DIM_SPECIALTY, "specialty_id")


def compute_revenue_delta(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Compute the net change to `POSTED_REVENUE` when the `new` postings replace the `old` ones."""
    reversals = (
        []
        if old is None
        else [old.withColumns({name: -col(name) for name in _MEASURE_COLUMNS})]
    )
    grouped = union_by_name([new, *reversals]).groupBy(*POSTED_REVENUE.key)
    return grouped.agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
