"""Exceptions raised by the library. Their messages never include data values."""

from __future__ import annotations

from collections.abc import Sequence


class TidemarkError(Exception):
    """Base class for all Tidemark exceptions."""


class SpecError(TidemarkError, ValueError):
    """A spec or a run parameter is invalid. Raised before anything is written."""


class MissingTableError(TidemarkError):
    """A table was read before its first load."""


class SchemaDriftError(TidemarkError):
    """The schema of the incoming rows does not match the target table."""


class ConcurrentWriteError(TidemarkError):
    """Another writer modified the table while a write was in progress."""


class LoadError(TidemarkError):
    """A table could not be loaded. Its stored rows are unchanged."""

    def __init__(self, table: str, reason: str) -> None:
        super().__init__(f"load of {table} failed: {reason}")
        self.table = table
        self.reason = reason


class QualityGateError(TidemarkError):
    """Checks with severity ``error`` failed. ``report`` contains all results, including passing checks."""

    def __init__(
        self, failures: Sequence[str], tables: Sequence[str], report: Sequence = ()
    ) -> None:
        super().__init__("quality checks failed: " + ", ".join(failures))
        self.failures = tuple(failures)
        self.tables = tuple(tables)
        self.report = tuple(report)
