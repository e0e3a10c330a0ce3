"""Declarative table specs: columns, load strategy and data quality checks."""

from tidemark.specs.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    Matches,
    NotNull,
    Range,
    References,
    RowCheck,
    Unique,
)
from tidemark.specs.tables import (
    FULL_REFRESH,
    INCREMENTAL,
    Derived,
    Domain,
    Mapped,
    Rule,
    TableSpec,
    rules_of,
)

__all__ = [
    "ERROR",
    "FULL_REFRESH",
    "INCREMENTAL",
    "WARN",
    "AcceptedValues",
    "Check",
    "Derived",
    "Domain",
    "Mapped",
    "Matches",
    "NotNull",
    "Range",
    "References",
    "RowCheck",
    "Rule",
    "TableSpec",
    "Unique",
    "rules_of",
]
