"""Shared measures and sort orders that keep different versions of a report comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_if

from wardstar.functions.numbers import percent
from wardstar.operators.joins import broadcast_if_small
from wardstar.operators.ranking import top_k

TOP_PAIRS = 20
DIAGNOSIS_LABELS = ("icd10_code", "icd10_description")
PROCEDURE_LABELS = ("cpt_code", "cpt_description")
PAIR_LABELS = (*DIAGNOSIS_LABELS, *PROCEDURE_LABELS)
VOLUME_GROUP = ("month", "specialty_name", "encounter_type")


def merge_equal_labels(
    df: DataFrame, code_lookup: DataFrame, id_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Map each code ID to the lowest ID with the same labels, to avoid shuffling text columns.

    Rows whose ID is missing from `code_lookup` are dropped.
    """
    canonical_id = F.min(id_col).over(Window.partitionBy(*label_cols)).alias("lowest")
    joined = df.join(
        broadcast_if_small(code_lookup.select(id_col, canonical_id)), id_col
    )
    return joined.drop(id_col).withColumnRenamed("lowest", id_col)


def top_pairs(pairs: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Return the top `k` code pairs by count. Ties are common at the cutoff; labels break them."""
    tiebreak_cols = ("icd10_code", "cpt_code", "icd10_description", "cpt_description")
    return top_k(pairs, "encounter_count", k, tiebreak_cols)


def format_volume_report(totals: DataFrame) -> DataFrame:
    """Select the monthly volume report's columns and sort its rows."""
    report = totals.select(*VOLUME_GROUP, "total_encounters", "unique_patients")
    return report.orderBy(*map(asc_nulls_last, VOLUME_GROUP))


def readmission_measures(is_index: Column | None = None) -> list[Column]:
    """Return aggregates over `is_readmit_30d`. Without `is_index`, every row is an index stay."""
    stay_count = count("*") if is_index is None else count_if(is_index)
    readmission_count = count_if("is_readmit_30d")
    return [
        stay_count.alias("index_stays"),
        readmission_count.alias("readmissions"),
        percent(readmission_count, stay_count).alias("readmission_rate_pct"),
    ]
