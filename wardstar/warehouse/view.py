"""The star schema as non-materialized views over the source tables.

Any warehouse report also runs on a `StarSchemaView` with the same result, which is useful for
ad hoc queries on extracts that were never loaded. Source ids are used in place of surrogate keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from wardstar.model.rules import (
    DEFAULT_RULES,
    ENCOUNTER_TYPES,
    BusinessRules,
    is_index_stay,
)
from wardstar.model.spec import Tables
from wardstar.model.star_tables import (
    BRIDGE_DIAGNOSES,
    BRIDGE_PROCEDURES,
    DIM_ENCOUNTER_TYPE,
    FACT_ENCOUNTERS,
    STAR_TABLES,
)
from wardstar.operators.constraints import conform_to_schema
from wardstar.sources.extracts import Extracts
from wardstar.warehouse.bridges import diagnosis_links, procedure_links
from wardstar.warehouse.dimensions import build_dimension_members, with_unknown_member
from wardstar.warehouse.facts import derive_facts
from wardstar.warehouse.star import StarSchema

_SPECS_BY_NAME = {spec.name: spec for spec in STAR_TABLES}


class StarSchemaView(StarSchema):
    """A view equivalent to an initial load of `sources`. `facts` derives only requested columns."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Tables,
        rules: BusinessRules = DEFAULT_RULES,
        *,
        unknown_members: bool = True,
    ) -> None:
        super().__init__({}, rules)
        self._spark = spark
        self._src = sources
        self._unknown_members = unknown_members
        # Failed lookups default to the Unknown key, so lookup tables need no Unknown members.
        self._lookups = (
            StarSchemaView(spark, sources, rules, unknown_members=False)
            if unknown_members
            else self
        )

    @classmethod
    def of_extracts(cls, spark: SparkSession, source_dir: str) -> StarSchemaView:
        return cls(spark, Extracts(spark, source_dir))

    def __contains__(self, name: object) -> bool:
        return name in _SPECS_BY_NAME

    def __iter__(self) -> Iterator[str]:
        return iter(_SPECS_BY_NAME)

    def __len__(self) -> int:
        return len(_SPECS_BY_NAME)

    def __getitem__(self, name: str) -> DataFrame:
        spec = _SPECS_BY_NAME[name]
        if spec is FACT_ENCOUNTERS:
            return self.facts(*spec.columns)
        if spec is BRIDGE_DIAGNOSES:
            bridge = diagnosis_links(self._src["encounter_diagnoses"], self._lookups)
            return conform_to_schema(bridge, spec.fields)
        if spec is BRIDGE_PROCEDURES:
            bridge = procedure_links(self._src["encounter_procedures"], self._lookups)
            return conform_to_schema(
                bridge.withColumn(spec.id_column, col(spec.key[0])), spec.fields
            )
        key = col(spec.key[0])
        if spec is DIM_ENCOUNTER_TYPE:
            key = array_position(lit(list(ENCOUNTER_TYPES)), key)
        members = build_dimension_members(
            self._spark, spec, self._src, self._lookups
        ).withColumn(spec.id_column, key)
        if self._unknown_members:
            return with_unknown_member(members, spec)
        return conform_to_schema(members, spec.fields)

    def facts(self, *columns: str) -> DataFrame:
        return self._derive(self._src["encounters"], columns)

    def index_stays(self, *columns: str) -> DataFrame:
        stays = self._src["encounters"].filter(is_index_stay())
        return self._derive(stays, (*columns, "is_readmit_30d"))

    def _derive(self, encounters: DataFrame, columns: Sequence[str]) -> DataFrame:
        facts = derive_facts(encounters, self._src, self._lookups, columns)
        fields = {field.name: field for field in FACT_ENCOUNTERS.fields}
        keyed_facts = facts.withColumn("encounter_sk", col("encounter_id"))
        return conform_to_schema(keyed_facts, [fields[name] for name in columns])
