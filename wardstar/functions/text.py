"""Text expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat, lit, when


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name, separated by a space.

    Returns null if either is null, so a partial name is never mistaken for a complete one.
    """
    return concat(first, lit(" "), last)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
