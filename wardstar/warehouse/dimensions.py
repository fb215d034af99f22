"""Build and load the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, lit, when

from wardstar.functions.dates import date_key
from wardstar.functions.text import full_name
from wardstar.model.rules import (
    EMERGENCY,
    ENCOUNTER_TYPES,
    INPATIENT,
    UNKNOWN,
    UNKNOWN_KEY,
    BusinessRules,
)
from wardstar.model.spec import Field, Tables, TableSpec
from wardstar.model.star_tables import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_ENCOUNTER_TYPE,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_SPECIALTY,
    SOURCE_BY_TABLE,
)
from wardstar.operators.constraints import conform_to_schema
from wardstar.operators.joins import look_up
from wardstar.sources.literals import inline_rows
from wardstar.warehouse.load import LoadTransaction
from wardstar.warehouse.star import StarSchema


def build_calendar(spark: SparkSession, rules: BusinessRules) -> DataFrame:
    """Build one row per calendar day, with ISO weekdays and weeks and English day and month names."""
    day = date_add(lit(rules.calendar_start), col("id").cast("int"))
    dates = spark.range(rules.calendar_length, numPartitions=1).select(
        day.alias("calendar_date")
    )
    return dates.withColumn("date_key", date_key("calendar_date")).selectExpr(
        "*",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "date_format(calendar_date, 'yyyy-MM') AS year_month",
        "dayofmonth(calendar_date) AS day_of_month",
        "weekday(calendar_date) + 1 AS day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        "weekofyear(calendar_date) AS week_of_year",
        "weekday(calendar_date) >= 5 AS is_weekend",
    )


def encounter_types(spark: SparkSession) -> DataFrame:
    """Build the encounter types from a static list, so types absent from the data are included."""
    type_rows = [{"type_name": name} for name in ENCOUNTER_TYPES]
    return inline_rows(spark, [Field("type_name", "string")], type_rows).selectExpr(
        "type_name",
        f"type_name = '{INPATIENT}' AS is_inpatient",
        f"type_name = '{EMERGENCY}' AS is_emergency",
    )


def with_full_name(df: DataFrame) -> DataFrame:
    return df.withColumn("full_name", full_name())


def denormalize_providers(providers: DataFrame, dims: Tables) -> DataFrame:
    """Enrich providers with the key and name of their specialty and home department."""
    specialty_defaults = {"specialty_key": UNKNOWN_KEY, "specialty_name": UNKNOWN}
    department_defaults = {"department_key": UNKNOWN_KEY, "department_name": UNKNOWN}
    providers = look_up(
        providers, dims[DIM_SPECIALTY.name], "specialty_id", specialty_defaults
    )
    providers = look_up(
        providers, dims[DIM_DEPARTMENT.name], "department_id", department_defaults
    )
    return with_full_name(providers)


def build_dimension_members(
    spark: SparkSession, spec: TableSpec, src: Tables, dims: StarSchema
) -> DataFrame:
    """Build a dimension's members from the sources, without surrogate keys or an Unknown member."""
    if spec is DIM_DATE:
        return build_calendar(spark, dims.rules)
    if spec is DIM_ENCOUNTER_TYPE:
        return encounter_types(spark)
    source_df = src[SOURCE_BY_TABLE[spec.name]]
    if spec is DIM_PROVIDER:
        return denormalize_providers(source_df, dims)
    return with_full_name(source_df) if spec is DIM_PATIENT else source_df


def with_unknown_member(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the Unknown member.

    A source row with the same natural key replaces the placeholder and takes its surrogate key.
    """
    unknown_row = {field.name: field.unknown for field in spec.fields}
    (natural_key,) = spec.key
    is_unknown = col(natural_key) == unknown_row[natural_key]
    df = conform_to_schema(df, spec.fields)
    # Natural keys are unique, so the broadcast side has at most one row.
    replacement = broadcast(df.filter(is_unknown).select(natural_key))
    placeholder = inline_rows(df.sparkSession, spec.fields, [unknown_row])
    surrogate_key = when(is_unknown, UNKNOWN_KEY).otherwise(col(spec.id_column))
    return placeholder.join(replacement, natural_key, "left_anti").unionByName(
        df.withColumn(spec.id_column, surrogate_key)
    )


def load_dimension(load: LoadTransaction, src: Tables, spec: TableSpec) -> None:
    """Upsert one dimension. Specialties and departments must be loaded before providers."""
    members = build_dimension_members(load.spark, spec, src, load.star)
    load.upsert(
        spec, members if spec.name in load.star else with_unknown_member(members, spec)
    )
