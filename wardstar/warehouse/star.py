"""Read access to a star schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wardstar.functions.dates import month_from_date_key
from wardstar.model.rules import DEFAULT_RULES, UNKNOWN_DATE, UNKNOWN_KEY, BusinessRules
from wardstar.model.spec import Tables, TableSpec
from wardstar.model.star_tables import FACT_ENCOUNTERS
from wardstar.operators.joins import broadcast_if_small
from wardstar.operators.merge import matching_rows
from wardstar.operators.pruning import KeySet
from wardstar.sources.store import Snapshot


class StarSchema(Mapping[str, DataFrame]):
    """Warehouse tables by name, together with the business rules used to load them."""

    def __init__(self, tables: Tables, rules: BusinessRules = DEFAULT_RULES) -> None:
        self._tables = tables
        self.rules = rules

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def rows_of(self, spec: TableSpec, keys: KeySet) -> DataFrame:
        """Read the rows matching `keys` from a clustered table, avoiding a full scan."""
        if isinstance(self._tables, Snapshot):
            return self._tables.rows_of(spec.name, keys, spec.cluster_by)
        return keys.select(self[spec.name], spec.cluster_by)

    def matching(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        """Return stored rows whose key is in the staged `batch`, pruning if the layout allows."""
        target = self[spec.name]
        pruning_col = spec.cluster_by or next(iter(spec.sort_by), None)
        if pruning_col in spec.key and (pruning_col, "bigint") in target.dtypes:
            keys = KeySet.of(batch, pruning_col, is_unique=len(spec.key) == 1)
            target = (
                self.rows_of(spec, keys)
                if spec.cluster_by
                else keys.select(target, pruning_col)
            )
            if len(spec.key) == 1:
                return target
        return matching_rows(target, batch, spec)

    def facts(self, *columns: str) -> DataFrame:
        """Select `columns` from the encounter fact table."""
        return self[FACT_ENCOUNTERS.name].select(*columns)

    def index_stays(self, *columns: str) -> DataFrame:
        """Select `columns` and `is_readmit_30d` for index admissions."""
        return (
            self[FACT_ENCOUNTERS.name]
            .filter(is_index_admission())
            .select(*columns, "is_readmit_30d")
        )

    def label(
        self,
        df: DataFrame,
        dimension: TableSpec,
        *attributes: str,
        role: str | None = None,
    ) -> DataFrame:
        """Replace a dimension's surrogate key in `df` with `attributes`, given as SQL expressions.

        `role` names the foreign key column when it differs from the dimension's key, as with the
        role-playing date dimension.
        """
        join_key = role or dimension.id_column
        members = self[dimension.name].selectExpr(
            f"{dimension.id_column} AS {join_key}", *attributes
        )
        return df.join(broadcast_if_small(members), join_key, "left").drop(join_key)

    def with_plain_unknown(self, dimension: TableSpec) -> StarSchema:
        """Return a schema with only `dimension`, its Unknown member reset to the declared defaults.

        A source row with id -1 overwrites the Unknown member's attributes. Reports that group
        failed lookups under that member must not attribute them to that source row.
        """
        is_unknown = col(dimension.id_column) == UNKNOWN_KEY
        attributes = {
            field.name: when(is_unknown, field.unknown).otherwise(col(field.name))
            for field in dimension.fields
        }
        return StarSchema(
            {dimension.name: self[dimension.name].withColumns(attributes)}, self.rules
        )


def admit_month() -> Column:
    """Return the first day of the admission month, or the Unknown date for an undated fact."""
    return coalesce(month_from_date_key("admit_date_key"), lit(UNKNOWN_DATE)).alias(
        "month"
    )


def is_index_admission() -> Column:
    """Return a predicate for discharged inpatient stays, which are eligible for readmission."""
    return expr(f"is_inpatient AND discharge_date_key != {UNKNOWN_KEY}")
