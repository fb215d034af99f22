"""Reference SQL that defines each query's expected result over the source tables.

The statements live in a `sql` directory next to the code they describe. They target DuckDB and
favor clarity over speed, and the tests validate the Spark jobs against them. Surrogate keys are
omitted because their values are not fixed.
"""

from __future__ import annotations

from importlib.resources import files


def _read(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `facts` and `payable`, to `statement`."""
    return f"{_read('wardstar.model', 'shared_terms')}SELECT * FROM (\n{statement})"


def plain_sql(package: str, name: str) -> str:
    """Return the complete SQL statement for query `name` in `package`."""
    return with_shared_ctes(_read(package, name))
