"""Table specs and the domain that groups them. Specs are validated on construction."""

from __future__ import annotations

import inspect
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from hashlib import sha256

from pyspark.sql import Column

from tidemark.errors import SpecError
from tidemark.functions.casts import ColumnType, Temporal
from tidemark.functions.masking import MASKS
from tidemark.functions.nested import parse_field_path
from tidemark.functions.sql_text import is_name, extract_identifiers
from tidemark.specs.checks import Check, References, names_of

FULL_REFRESH = "full_refresh"
INCREMENTAL = "incremental"

# Lineage columns that every load appends after the spec's columns. Derived columns may reference the run date.
RUN_DATE_COLUMN = "pipeline_load_date"
LINEAGE_COLUMNS = (
    "source_system",
    "source_table_name",
    "batch_id",
    "pipeline_inserted_at",
    RUN_DATE_COLUMN,
)

CURRENT_DATE_FUNCTIONS = ("current_date", "curdate")
CURRENT_TIMESTAMP_FUNCTIONS = ("current_timestamp", "localtimestamp", "now")


@dataclass(frozen=True)
class Mapped:
    """A mapping from a raw column to a cleaned column, with an optional ``cast`` followed by an optional ``mask``.

    The ``source`` may be a nested field, such as ``payload.rooms[0].name``.
    """

    source: str
    target: str
    cast: ColumnType | None = None
    mask: str | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.target, "column")
        if self.cast is not None and not isinstance(self.cast, ColumnType):
            raise SpecError(
                f"the cast of {self.target} is not a column type: {self.cast!r}"
            )
        if self.mask is not None and self.mask not in MASKS:
            raise SpecError(
                f"unknown mask {self.mask!r} for {self.target}; use one of {sorted(MASKS)}"
            )

    @property
    def mentions(self) -> set[str]:
        """The lowercase source path and its top-level column name."""
        return {
            self.source.lower(),
            *map(str, parse_field_path(self.source.lower())[:1]),
        }


@dataclass(frozen=True)
class Derived:
    """A column computed from a Spark SQL expression, or from a column function applied to the ``inputs`` columns.

    Both forms can reference raw columns, earlier cleaned columns, and the run date as ``pipeline_load_date`` or
    ``CURRENT_DATE()``. If a raw and a cleaned column share a name, the raw column takes precedence.
    """

    target: str
    expression: str | Callable[..., Column]
    inputs: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_identifier(self.target, "column")
        object.__setattr__(self, "inputs", names_of(self.inputs))
        if callable(self.expression):
            try:
                inspect.signature(self.expression).bind(*self.inputs)
            except TypeError as error:
                raise SpecError(
                    f"the inputs of derived column {self.target} do not fit its function"
                ) from error
        elif not isinstance(self.expression, str) or not self.expression.strip():
            raise SpecError(f"derived column {self.target} needs an expression")

    @property
    def mentions(self) -> set[str]:
        """Lowercase identifiers in the expression; a superset of the columns it reads."""
        return (
            {name.lower() for name in self.inputs}
            if callable(self.expression)
            else extract_identifiers(self.expression)
        )


@dataclass(frozen=True)
class TableSpec:
    """Specification for transforming a raw table into a cleaned table.

    Attributes:
        name: Name of both the raw and the cleaned table.
        columns: Cleaned columns in output order. Unlisted raw columns are dropped.
        checks: Data quality checks in report order.
        strategy: ``full_refresh`` overwrites the table on each load; ``incremental`` appends newer rows.
        watermark: Raw column containing each row's change time.
        key: Cleaned columns that form the primary key. Used by merges, but not enforced by loads.
        cluster_by: Cleaned columns, or SQL expressions over them, used to range-cluster rows on write.
        arrival: Raw column containing each row's arrival time. Breaks ties between versions of a record.
        watermark_date: Raw column containing the watermark's date, typically the raw table's partition
            column. Incremental loads also filter on it to prune old partitions.
        enabled: Whether to load and check the table. A disabled table is skipped even if explicitly requested.
    """

    name: str
    columns: Sequence[Mapped | Derived]
    checks: Sequence[Check] = ()
    _: KW_ONLY
    strategy: str = FULL_REFRESH
    watermark: str | None = None
    key: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    arrival: str | None = None
    watermark_date: str | None = None
    enabled: bool = True

    def __post_init__(self) -> None:
        for attribute, normalize in dict(
            columns=tuple, checks=tuple, key=names_of, cluster_by=names_of
        ).items():
            object.__setattr__(self, attribute, normalize(getattr(self, attribute)))
        validate_identifier(self.name, "table")
        if error := next(self._problems(), None):
            raise SpecError(f"table {self.name}: {error}")

    def _problems(self) -> Iterable[str]:
        if self.strategy not in (FULL_REFRESH, INCREMENTAL):
            yield f"unknown load strategy {self.strategy!r}"
        if not self.columns:
            yield "it has no columns"
        if not all(isinstance(check, Check) for check in self.checks):
            yield "it lists something as a check that is none"
        counts = Counter(name.lower() for name in (*self.targets, *LINEAGE_COLUMNS))
        yield from (
            f"column {name} is listed twice or reserved for lineage"
            for name, n in counts.items()
            if n > 1
        )
        expressions = [
            *self.cluster_by,
            *(expr for check in self.checks for expr in check.expressions),
        ]
        referenced_columns = [
            *filter(is_name, expressions),
            *(name for check in self.checks for name in check.inputs),
        ]
        yield from (
            f"it has no cleaned column {name}"
            for name in referenced_columns
            if not self.stores(name)
        )
        mapped = {column.target.lower() for column in self.mapped}
        yield from (
            f"key column {name} is not a mapped column"
            for name in self.key
            if name.lower() not in mapped
        )
        change_time = self.change_time
        if change_time and (
            change_time.mask or not isinstance(change_time.cast, Temporal | None)
        ):
            yield f"watermark {self.watermark} must stay an unmasked date or timestamp"

    @property
    def targets(self) -> list[str]:
        """The cleaned column names, excluding lineage columns."""
        return [column.target for column in self.columns]

    @property
    def mapped(self) -> list[Mapped]:
        """The columns mapped directly from raw columns."""
        return [column for column in self.columns if isinstance(column, Mapped)]

    @property
    def change_time(self) -> Mapped | None:
        """The watermark's column mapping, or None if the watermark is unset or unmapped."""
        watermark = (self.watermark or "").lower()
        return next(
            (
                column
                for column in reversed(self.mapped)
                if column.source.lower() == watermark
            ),
            None,
        )

    @property
    def change_column(self) -> str:
        """The cleaned name of the watermark column. Raises ``SpecError`` if there is no mapped watermark."""
        if self.change_time is None:
            raise SpecError(f"table {self.name}: this job needs a mapped watermark")
        return self.change_time.target

    @property
    def arrival_column(self) -> str:
        """The name of the raw arrival time column. Raises ``SpecError`` if none is configured."""
        if self.arrival is None:
            raise SpecError(f"table {self.name}: this job needs an arrival column")
        return self.arrival

    @property
    def run_dependent(self) -> list[str]:
        """The derived columns that depend on the run date or current time, directly or transitively."""
        volatile_names = {
            RUN_DATE_COLUMN,
            *CURRENT_DATE_FUNCTIONS,
            *CURRENT_TIMESTAMP_FUNCTIONS,
        }
        dependents = []
        for column in self.columns:
            if isinstance(column, Derived) and volatile_names & column.mentions:
                volatile_names.add(column.target.lower())
                dependents.append(column.target)
        return dependents

    @property
    def record_id(self) -> str:
        """The primary key column. Raises ``SpecError`` if the key is missing or composite."""
        if len(self.key) != 1:
            raise SpecError(
                f"table {self.name}: this job needs a key of exactly one column"
            )
        return self.key[0]

    def as_of(self, run_date: date) -> TableSpec:
        """Return a copy of the spec with its checks bound to the given run date."""
        return replace(self, checks=[check.as_of(run_date) for check in self.checks])

    def only(self, targets: Iterable[str]) -> TableSpec:
        """Return a spec pruned to ``targets`` and their dependencies, so it requires fewer raw columns."""
        required_names = {name.lower() for name in targets}
        for column in reversed(self.columns):
            if isinstance(column, Derived) and column.target.lower() in required_names:
                required_names |= column.mentions
        columns = [
            column for column in self.columns if column.target.lower() in required_names
        ]
        key = self.key if required_names.issuperset(map(str.lower, self.key)) else ()
        return replace(self, columns=columns, key=key, checks=(), cluster_by=())

    def stores(self, name: str) -> bool:
        """Return whether the cleaned table has the given column, including lineage columns."""
        return name.lower() in map(str.lower, (*self.targets, *LINEAGE_COLUMNS))

    def column(self, target: str) -> Mapped | Derived:
        """Return the column definition with the given cleaned name."""
        for column in self.columns:
            if column.target.lower() == target.lower():
                return column
        raise SpecError(f"table {self.name}: it has no cleaned column {target}")


@dataclass(frozen=True)
class Domain:
    """A group of tables that are loaded together, in load order.

    ``source_system`` is written to every row. The three schemas name the domain's directories in the raw,
    cleaned and audit zones, and default to the source system.
    """

    source_system: str
    tables: Sequence[TableSpec]
    _: KW_ONLY
    source_schema: str | None = None
    target_schema: str | None = None
    audit_schema: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "tables", tuple(self.tables))
        for attribute in ("source_schema", "target_schema", "audit_schema"):
            schema = getattr(self, attribute) or self.source_system
            object.__setattr__(self, attribute, validate_identifier(schema, "schema"))
        counts = Counter(table.name.upper() for table in self.tables)
        if duplicates := [name for name, n in counts.items() if n > 1]:
            raise SpecError(f"tables are listed twice: {', '.join(duplicates)}")
        for rule in rules_of(self.tables, References):
            parent = self.find(rule.check.parent_table)
            if parent and not parent.stores(rule.check.parent_column):
                raise SpecError(
                    f"table {rule.table}: {rule.check.detail} names a column that does not exist"
                )

    def find(self, name: str) -> TableSpec | None:
        """Return the table spec with the given name (case-insensitive), or None if not found."""
        return next(
            (table for table in self.tables if table.name.upper() == name.upper()), None
        )

    def table(self, name: str) -> TableSpec:
        """Return the table spec with the given name (case-insensitive), or raise ``SpecError``."""
        if (table := self.find(name)) is None:
            raise SpecError(f"unknown table {name!r}")
        return table

    def select(self, names: Sequence[str] | None = None) -> list[TableSpec]:
        """Return the enabled tables in load order, filtered to ``names`` if any are given."""
        requested = {self.table(name).name for name in names_of(names or ())}
        return [
            table
            for table in self.tables
            if table.enabled and (not requested or table.name in requested)
        ]

    def edited(self, name: str, **changes) -> Domain:
        """Return a copy of the domain with ``changes`` applied to the named table's spec."""
        spec = self.table(name)
        return replace(
            self,
            tables=[
                replace(table, **changes) if table is spec else table
                for table in self.tables
            ],
        )


@dataclass(frozen=True)
class Rule:
    """A check on a specific table, with its position in the report."""

    ordinal: int
    table: str
    check: Check

    @property
    def token(self) -> str:
        """The rule label used in failure messages, such as ``LEASE:unique:LEASE_ID``."""
        return f"{self.table}:{self.check.kind}:{self.check.subject}"

    @property
    def identity(self) -> str:
        """A hash of the full rule definition, stable when other rules are added or reordered."""
        return sha256(repr((self.table, self.check)).encode()).hexdigest()[:16]


def rules_of(specs: Iterable[TableSpec], kind: type[Check] = Check) -> list[Rule]:
    """Return the rules of the given check type, numbered from 1 across all checks in table and check order."""
    checks = [(spec.name, check) for spec in specs for check in spec.checks]
    return [
        Rule(ordinal, table, check)
        for ordinal, (table, check) in enumerate(checks, 1)
        if isinstance(check, kind)
    ]


def validate_identifier(name: str, object_type: str) -> str:
    """Return ``name`` if it is a safe column or directory name; otherwise raise ``SpecError``."""
    if not isinstance(name, str) or not re.fullmatch(
        r"[A-Za-z_][A-Za-z0-9_]{0,199}", name
    ):
        raise SpecError(
            f"{name!r} is not a valid {object_type} name; use up to 200 letters, digits and underscores"
        )
    return name
