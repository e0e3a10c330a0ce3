"""The six data quality check types. Checks run on cleaned values, after casting and masking."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.errors import SpecError
from tidemark.functions.calendar import timestamp_ntz_literal
from tidemark.functions.columns import any_of, regexp_full_match
from tidemark.functions.sql_text import (
    to_java_regex,
    split_expressions,
    extract_identifiers,
    replace_current_date,
)

ERROR = "error"
WARN = "warn"

Bound = int | float | Decimal | date | str


@dataclass(frozen=True)
class Check(ABC):
    """Base class for checks on a cleaned table. Violations fail the run at severity ``error``, but not ``warn``."""

    kind: ClassVar[str]
    severity: str = field(default=WARN, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise SpecError(
                f"unknown severity {self.severity!r}; use {ERROR!r} or {WARN!r}"
            )

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """The cleaned columns that the check validates."""

    @property
    def expressions(self) -> list[str]:
        """The SQL expressions used by the check."""
        return []

    @property
    def mentions(self) -> set[str]:
        """Lowercase identifiers in the check; a superset of the columns it reads."""
        return extract_identifiers(" ".join([*self.inputs, *self.expressions]))

    def as_of(self, run_date: date) -> Check:
        """Return the check bound to the given run date."""
        return self

    @property
    def subject(self) -> str:
        """The checked column names, formatted for failure messages."""
        return ", ".join(self.inputs).upper()

    @property
    def detail(self) -> str:
        """The description of the check shown in the report."""
        return self.subject


@dataclass(frozen=True)
class ColumnCheck(Check):
    """Base class for single-column checks."""

    column: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column,)


class RowCheck(ColumnCheck):
    """Base class for checks that evaluate each row independently and count the failing rows."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null."""

    kind = "not_null"

    def broken(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Range(RowCheck):
    """Check that non-null values are within inclusive bounds. An omitted or null bound is ignored.

    A string bound is a SQL expression over the cleaned row, where ``CURRENT_DATE()`` resolves to ``run_date`` if set.
    """

    kind = "range"
    low: Bound | None = None
    high: Bound | None = None
    run_date: date | None = field(default=None, kw_only=True, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        bounds = [bound for bound in (self.low, self.high) if bound is not None]
        if not bounds or not all(
            isinstance(bound, Bound) and str(bound).strip() for bound in bounds
        ):
            raise SpecError(
                f"the range of {self.column} needs a number, date or expression as a bound"
            )
        if not self.expressions and bounds[0] > bounds[-1]:
            raise SpecError(f"the range of {self.column} is empty")

    @property
    def expressions(self) -> list[str]:
        return [bound for bound in (self.low, self.high) if isinstance(bound, str)]

    @property
    def detail(self) -> str:
        return f"{self.subject} [{self.low},{self.high}]"

    def as_of(self, run_date: date) -> Range:
        return replace(self, run_date=run_date)

    def broken(self) -> Column:
        value = F.col(self.column)
        comparisons = ((operator.lt, self.low), (operator.gt, self.high))
        return any_of(
            compare(value, self._limit(bound))
            for compare, bound in comparisons
            if bound is not None
        )

    def _limit(self, bound: Bound) -> Column:
        if isinstance(bound, str):
            return F.expr(
                replace_current_date(bound, f"DATE '{self.run_date}'")
                if self.run_date
                else bound
            )
        if isinstance(bound, date):
            return timestamp_ntz_literal(bound)
        return F.lit(
            float(bound)
            if isinstance(bound, int) and bound.bit_length() > 63
            else bound
        )


@dataclass(frozen=True)
class Matches(RowCheck):
    """Check that non-null values, cast to string, fully match a Java regex. POSIX character classes are supported."""

    kind = "regex"
    pattern: str

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "pattern", to_java_regex(str(self.pattern)))

    def broken(self) -> Column:
        return ~regexp_full_match(F.col(self.column).cast("string"), self.pattern)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that non-null values, cast to string, exactly match one of the accepted values."""

    kind = "accepted_values"
    values: Sequence

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.values, str) or not self.values or None in self.values:
            raise SpecError(
                f"the accepted values of {self.column} must be a list of at least one value, without null"
            )
        string_values = tuple(
            str(value).lower() if isinstance(value, bool) else str(value)
            for value in self.values
        )
        object.__setattr__(self, "values", string_values)

    def broken(self) -> Column:
        return ~F.col(self.column).cast("string").isin(*self.values)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the key is unique. Counts duplicate keys rather than rows, and treats nulls as equal."""

    kind = "unique"
    columns: Sequence[str]

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "columns", names_of(self.columns))
        if not self.columns:
            raise SpecError("a unique check needs at least one column")

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(self.columns)


@dataclass(frozen=True)
class References(ColumnCheck):
    """Check referential integrity: non-null values must exist in the cleaned parent column. Counts orphan rows."""

    kind = "referential"
    parent_table: str
    parent_column: str

    @property
    def detail(self) -> str:
        return f"{self.subject} -> {self.parent_table}.{self.parent_column}".upper()


def names_of(names: str | Sequence[str]) -> tuple[str, ...]:
    """Normalize a sequence or comma-separated string of names or expressions to a tuple."""
    return tuple(split_expressions(names) if isinstance(names, str) else names)
