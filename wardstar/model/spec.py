"""Table schema and constraint specifications.

Parquet does not enforce primary keys, foreign keys or length limits, so `TableSpec` declares
these constraints and `wardstar.operators.constraints` enforces them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column definition: SQL type, constraints and the value used when a load omits it.

    `generated` is a SQL expression over the other columns. `unknown` is the column's value for a
    dimension's Unknown member.
    """

    name: str
    type: str
    _: KW_ONLY
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    references: TableSpec | None = None
    default: object = None
    generated: str | None = None
    unknown: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout.

    `key` is the natural key that identifies a row across loads. `surrogate` is the surrogate key
    column generated by the warehouse. Files are sorted by `sort_by` so that Parquet statistics
    allow data skipping on those columns. Set `cluster_by` for a table mostly looked up by one id
    column: the table is then partitioned by that column's hash bucket and sorted by the column.
    """

    name: str
    fields: tuple[Field, ...]
    _: KW_ONLY
    key: tuple[str, ...]
    surrogate: str | None = None
    sort_by: tuple[str, ...] = ()
    cluster_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def id_column(self) -> str:
        """The column referenced by foreign keys in other tables."""
        return self.surrogate or self.key[0]

    @property
    def nullable_key(self) -> bool:
        """Whether any key column is nullable."""
        return any(
            field.name in self.key and not field.required for field in self.fields
        )

    @property
    def plain_fields(self) -> tuple[Field, ...]:
        """The fields with only the key's NOT NULL constraints retained, for tables of raw rows."""
        return tuple(
            Field(
                field.name,
                field.type,
                required=field.required and field.name in self.key,
            )
            for field in self.fields
        )
