"""Features shared by several models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p, lower, sign, trim, when

from wardstar.functions.dates import elapsed_hours
from wardstar.model.rules import ENCOUNTER_TYPES
from wardstar.operators.joins import look_up


def log_scale(value: Column | str) -> Column:
    """Return log(1 + value), or null for a negative value."""
    return when(sign(value) >= 0, log1p(value))


def stay_days() -> Column:
    """Return the length of stay in days, or null if it is negative or the encounter is open."""
    days = (
        elapsed_hours(col("encounter_date"), col("discharge_date")).cast("double") / 24
    )
    return when(days >= 0, days)


def normalized_encounter_type() -> Column:
    """Return the trimmed, lowercase encounter type, or null if it is not a known type."""
    normalized = lower(trim("encounter_type"))
    return when(
        normalized.isin(*(name.lower() for name in ENCOUNTER_TYPES)), normalized
    )


def with_specialty(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    return look_up(encounters, providers, "provider_id", {"specialty_id": None})
