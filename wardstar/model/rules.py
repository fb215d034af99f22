"""Business rules for encounter validation, claim revenue and readmissions."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit

from wardstar.functions.dates import days

# Every dimension has an Unknown member, so a failed lookup never drops a fact row.
UNKNOWN = "Unknown"
UNKNOWN_KEY = -1
UNKNOWN_DATE = date(1900, 1, 1)

# Known encounter types and claim statuses. Matching is case- and whitespace-sensitive.
OUTPATIENT, INPATIENT, EMERGENCY = ENCOUNTER_TYPES = ("Outpatient", "Inpatient", "ER")
PAID, PENDING, DENIED = CLAIM_STATUSES = ("Paid", "Pending", "Denied")


@dataclass(frozen=True)
class BusinessRules:
    """Configurable business rules. A warehouse persists the rules it was loaded with."""

    calendar_start: date = date(2023, 1, 1)
    calendar_end: date = date(2027, 12, 31)
    readmission_days: int = 30

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("the calendar ends before it starts")
        if self.readmission_days < 1:
            raise ValueError("readmission_days must be at least 1")

    @property
    def calendar_length(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1

    def outside_calendar(self, column: str) -> Column:
        """Return true for a date or timestamp outside the calendar range, and false for null."""
        start = self.calendar_start
        end_exclusive = self.calendar_end + timedelta(days=1)
        return expr(
            f"{column} IS NOT NULL AND ({column} < DATE'{start}' OR {column} >= DATE'{end_exclusive}')"
        )

    def encounter_faults(self) -> dict[str, Column]:
        """Return the violation conditions that exclude an encounter from the fact table."""
        return {
            "type_not_null": isnull("encounter_type"),
            "admit_date_in_calendar": self.outside_calendar("encounter_date"),
            "discharge_date_in_calendar": self.outside_calendar("discharge_date"),
        }

    def procedure_faults(self) -> dict[str, Column]:
        """Return the violation conditions that exclude a procedure from its bridge table."""
        return {"procedure_date_in_calendar": self.outside_calendar("procedure_date")}

    def is_loadable(self) -> Column:
        """Return true for an encounter that satisfies all fact table constraints."""
        return ~reduce(operator.or_, self.encounter_faults().values())

    def is_return(self, next_start: Column) -> Column:
        """Check whether the first encounter after `discharge_date` is in the readmission window."""
        window_end = col("discharge_date") + days(self.readmission_days)
        return coalesce(next_start <= window_end, lit(False))

    def to_properties(self) -> dict[str, str]:
        return {name: str(value) for name, value in vars(self).items()}

    @classmethod
    def from_properties(cls, properties: dict[str, str]) -> BusinessRules:
        return cls(
            date.fromisoformat(properties["calendar_start"]),
            date.fromisoformat(properties["calendar_end"]),
            int(properties["readmission_days"]),
        )


DEFAULT_RULES = BusinessRules()


def is_payable() -> Column:
    """Match claims that count as revenue: the status is neither null nor exactly `Denied`."""
    return col("claim_status") != DENIED


def is_index_stay() -> Column:
    """Match source encounters that are readmission index stays: discharged inpatient stays."""
    return (col("encounter_type") == INPATIENT) & isnotnull("discharge_date")
