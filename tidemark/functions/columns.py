"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return F.col(quoted(name))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive select expression so that the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expr))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels of all true conditions in the given order, or return null if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.nullif(F.concat_ws(separator, *labels), F.lit(""))


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")
