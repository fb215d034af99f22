"""Audit source tables for changed rows, duplicate entries and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, equal_null, expr, zeroifnull

from wardstar.functions.numbers import percent
from wardstar.model.rules import DEFAULT_RULES
from wardstar.model.source_tables import BILLING, ENCOUNTER_DIAGNOSES, ENCOUNTERS
from wardstar.model.spec import Tables
from wardstar.operators.compare import checksum, find_duplicate_groups
from wardstar.operators.joins import union_by_name
from wardstar.refresh.changes import current_encounters
from wardstar.sources.extracts import Extracts

LOOKBACK_DAYS = (7, 30, 45)

# Entry kind -> (table spec, key columns that identify duplicates, key columns that must be
# non-null). Procedures are excluded because they can legitimately repeat.
DUPLICATE_CHECK_SPECS = {
    "encounter": (ENCOUNTERS, ENCOUNTERS.columns[1:], ["patient_id", "encounter_date"]),
    "diagnosis": (
        ENCOUNTER_DIAGNOSES,
        ["encounter_id", "diagnosis_id"],
        ["encounter_id", "diagnosis_id"],
    ),
    "claim": (BILLING, BILLING.columns[1:], ["encounter_id"]),
}


def compare_daily_checksums(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and checksums of two encounter snapshots by admission date."""

    def aggregate_by_day(encounters: DataFrame, suffix: str) -> DataFrame:
        return encounters.groupBy(expr("date(encounter_date) AS admit_date")).agg(
            count("*").alias(f"rows_{suffix}"),
            checksum(ENCOUNTERS.columns).alias(f"checksum_{suffix}"),
        )

    daily_stats = (
        union_by_name(
            [aggregate_by_day(before, "before"), aggregate_by_day(after, "after")]
        )
        .groupBy("admit_date")
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ),
            *(
                F.max(name).alias(name)
                for name in ("checksum_before", "checksum_after")
            ),
        )
    )
    return daily_stats.withColumn(
        "changed", ~equal_null("checksum_before", "checksum_after")
    )


def find_duplicate_entries(src: Tables) -> DataFrame:
    """Find groups of encounters, diagnoses or claims that are duplicated under different IDs."""
    return union_by_name(
        find_duplicate_groups(
            src[spec.name].dropna(subset=required_cols), key_cols, spec.id_column
        ).selectExpr(f"'{kind}' AS entry_kind", "*")
        for kind, (spec, key_cols, required_cols) in DUPLICATE_CHECK_SPECS.items()
    )


def _coverage_by_lookback(
    feed: str, lags: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Count the total rows, missed rows and missed encounters for each lookback window.

    `lags` has the columns `encounter_id`, `lag` (in days) and `arrivals` (rows with that lag).
    """
    per_encounter = (
        lags.filter("lag IS NOT NULL")
        .groupBy("encounter_id")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            *(
                expr(f"sum(if(lag > {days}, arrivals, 0)) missed_{days}")
                for days in lookbacks
            ),
        )
    )
    window_structs = ", ".join(
        f"""struct({days} AS lookback_days,
                   coalesce(sum(arrivals), 0) AS total_rows,
                   coalesce(sum(missed_{days}), 0) AS missed_rows,
                   count_if(missed_{days} > 0) AS missed_encounters)"""
        for days in lookbacks
    )
    totals = per_encounter.selectExpr(f"array({window_structs}) AS windows")
    return totals.selectExpr(f"'{feed}' AS feed", "inline(windows)")


def count_late_arrivals(
    src: Tables, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Count claims and changes whose lag from the encounter date exceeds each lookback window."""
    claims = (
        src["billing"]
        .groupBy("encounter_id", "claim_date")
        .agg(count("*").alias("arrivals"))
        .join(src["encounters"], "encounter_id")
        .withColumn("lag", datediff("claim_date", "encounter_date"))
    )
    changes = src["encounter_changes"].selectExpr(
        "change_id",
        "encounter_id",
        "datediff(changed_at, encounter_date) AS lag",
        "1 AS arrivals",
    )
    feeds = {"claims": claims, "encounter_changes": changes.distinct()}
    coverage = union_by_name(
        _coverage_by_lookback(feed, lags, lookbacks) for feed, lags in feeds.items()
    )
    return coverage.withColumn(
        "missed_pct", percent(col("missed_rows"), col("total_rows"))
    )


def table_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which admission dates are affected by the encounter change feed."""
    src = Extracts(spark, source_dir)
    return compare_daily_checksums(
        src["encounters"], current_encounters(src, DEFAULT_RULES)
    )


def duplicate_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate entries that inflate counts or monetary totals."""
    return find_duplicate_entries(Extracts(spark, source_dir))


def lookback_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure what an incremental refresh would miss with a lookback of 7, 30 or 45 days."""
    return count_late_arrivals(Extracts(spark, source_dir))
