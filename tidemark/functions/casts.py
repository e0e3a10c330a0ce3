"""Column types for cleaned tables and the rules for casting raw values to them.

A value is *invalid* if it is too long, overflows its type after rounding, or is a string that cannot
be parsed. Each type exposes the same cast through three methods:

* ``convert`` never fails: overlong strings are kept intact and other invalid values become null;
* ``strict`` fails the job on an invalid value, with a message that names the column but not the value;
* ``fault`` returns the error code for an invalid value, or null for a valid one.

None of them depends on the session's ANSI setting.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tidemark.errors import SpecError
from tidemark.functions.columns import regexp_full_match

TOO_LONG = "too_long"
MALFORMED = "malformed"
OVERFLOW = "overflow"
CAST_ERRORS = (TOO_LONG, MALFORMED, OVERFLOW)

MAX_TIMESTAMP_PRECISION = 6

# Accepted string formats, ignoring leading and trailing spaces. Spark's built-in casts are more
# lenient: they parse "2024" as a date and "1e3" or "NaN" as numbers.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"

_CAST_ERROR_PATTERN = re.compile(r"a value of .+? does not fit \w+(?:\([0-9,]+\))?")


class ColumnType(ABC):
    """The type of a cleaned column. ``source`` is always the Spark type of the raw value."""

    @property
    @abstractmethod
    def spark_type(self) -> str:
        """The Spark type of converted values."""

    @abstractmethod
    def convert(self, value: Column, source: DataType) -> Column:
        """Cast the value to this type without raising on invalid input."""

    def fault(self, value: Column, source: DataType) -> Column:
        """Return one of ``CAST_ERRORS`` for an invalid value, or null for a valid one."""
        return F.when(
            value.isNotNull() & self.convert(value, source).isNull(),
            self._cause(value, source),
        )

    def strict(self, value: Column, source: DataType, column_name: str) -> Column:
        """Cast the value, failing the job with an error that names the column if the value is invalid."""
        converted = self.convert(value, source)
        if source.simpleString() == self.spark_type:
            return converted
        return F.coalesce(
            converted, F.when(value.isNotNull(), self._failure(column_name))
        )

    def _cause(self, value: Column, source: DataType) -> Column:
        return F.lit(MALFORMED)

    def _failure(self, column_name: str) -> Column:
        return F.raise_error(f"a value of {column_name} does not fit {self}")

    def __str__(self) -> str:
        return self.spark_type


@dataclass(frozen=True)
class Text(ColumnType):
    """A string of at most ``limit`` code points. Values are never trimmed, case-converted or truncated."""

    limit: int | None = None
    spark_type = "string"

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise SpecError(f"a text limit must be positive, not {self.limit}")

    def convert(self, value: Column, source: DataType) -> Column:
        return value if isinstance(source, StringType) else value.cast("string")

    def fault(self, value: Column, source: DataType) -> Column:
        if self.limit is None:
            return F.lit(None).cast("string")
        return F.when(F.length(self.convert(value, source)) > self.limit, TOO_LONG)

    def strict(self, value: Column, source: DataType, column_name: str) -> Column:
        text = self.convert(value, source)
        if self.limit is None:
            return text
        return F.when(
            F.length(text) > self.limit, self._failure(column_name)
        ).otherwise(text)

    def __str__(self) -> str:
        return "string" if self.limit is None else f"string({self.limit})"


class Numeric(ColumnType):
    """Base class for numeric types, which all accept the same string format."""

    def convert(self, value: Column, source: DataType) -> Column:
        if source.simpleString() == self.spark_type:
            return value
        if isinstance(source, StringType):
            return F.when(is_numeric_string(value), self._narrow(F.trim(value), source))
        return self._narrow(value, source)

    def _narrow(self, value: Column, source: DataType) -> Column:
        return value.try_cast(self.spark_type)

    def _cause(self, value: Column, source: DataType) -> Column:
        if isinstance(source, StringType):
            return F.when(is_numeric_string(value), OVERFLOW).otherwise(MALFORMED)
        return F.lit(OVERFLOW)


@dataclass(frozen=True)
class Integer(Numeric):
    """A 64-bit integer. Fractional values are rounded half away from zero."""

    spark_type = "bigint"

    def _narrow(self, value: Column, source: DataType) -> Column:
        # A direct cast would truncate 2.5 and reject "2.5"; casting to decimal first rounds both.
        rounded = (
            value
            if isinstance(source, IntegralType)
            else value.try_cast("decimal(19,0)")
        )
        return rounded.try_cast(self.spark_type)


@dataclass(frozen=True)
class Float(Numeric):
    """A 64-bit floating-point number."""

    spark_type = "double"

    def _narrow(self, value: Column, source: DataType) -> Column:
        number = value.try_cast(self.spark_type)
        return (
            F.when(F.abs(number) < float("inf"), number)
            if isinstance(source, StringType)
            else number
        )


@dataclass(frozen=True)
class Number(Numeric):
    """A fixed-point decimal. Values are rounded half away from zero to ``scale`` decimal places."""

    precision: int = 38
    scale: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.precision <= 38 and 0 <= self.scale <= self.precision):
            raise SpecError(
                f"no number has precision {self.precision} and scale {self.scale}"
            )

    @property
    def spark_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class Temporal(ColumnType):
    """Base class for dates and timestamps. ``format`` (a Spark datetime pattern) overrides the default formats."""

    format: str | None = None

    def convert(self, value: Column, source: DataType) -> Column:
        if source.simpleString() == self.spark_type:
            return value
        if isinstance(source, StringType):
            value = self._parse(F.trim(value))
        return value.try_cast(self.spark_type)

    def _parse(self, text: Column) -> Column:
        if self.format:
            pattern = F.lit(self.format)
            return F.when(
                F.try_to_timestamp(text, pattern).isNotNull(),
                F.to_timestamp_ntz(text, pattern),
            )
        return (
            F.when(
                regexp_full_match(text, f"{ISO_DATE_PATTERN}(?:{TIME_PATTERN})?"), text
            )
            .when(
                regexp_full_match(text, US_DATE_PATTERN),
                F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2"),
            )
            .try_cast("timestamp_ntz")
        )


@dataclass(frozen=True)
class Date(Temporal):
    """A calendar date. Any time of day is dropped."""

    spark_type = "date"


@dataclass(frozen=True)
class Timestamp(Temporal):
    """A timestamp without a time zone. Fractional seconds are truncated to ``precision`` digits (at most 6)."""

    precision: int = MAX_TIMESTAMP_PRECISION
    spark_type = "timestamp_ntz"

    def __post_init__(self) -> None:
        if not 0 <= self.precision <= 9:
            raise SpecError(f"no timestamp has precision {self.precision}")

    def convert(self, value: Column, source: DataType) -> Column:
        timestamp = super().convert(value, source)
        if self.precision >= MAX_TIMESTAMP_PRECISION:
            return timestamp
        remainder = F.extract(F.lit("second"), timestamp) % F.lit(
            Decimal(1).scaleb(-self.precision)
        )
        return timestamp - F.make_dt_interval(secs=remainder)


@dataclass(frozen=True)
class Instant(Timestamp):
    """A point in time. Wall-clock values and strings are interpreted in the session time zone."""

    spark_type = "timestamp"


@dataclass(frozen=True)
class Variant(ColumnType):
    """A semi-structured value, such as a JSON document. A JSON null becomes a SQL null."""

    spark_type = "variant"

    def convert(self, value: Column, source: DataType) -> Column:
        if isinstance(source, VariantType):
            return F.when(~F.is_variant_null(value), value)
        is_nested = isinstance(source, StructType | MapType | ArrayType)
        return (
            F.to_variant_object(value) if is_nested else value.try_cast(self.spark_type)
        )


@dataclass(frozen=True)
class Boolean(ColumnType):
    """A boolean, converted using Spark's built-in cast rules."""

    spark_type = "boolean"

    def convert(self, value: Column, source: DataType) -> Column:
        return value.try_cast(self.spark_type)


# Type names allowed in spec files (Spark names and common warehouse aliases), each mapped to its
# class and maximum number of arguments.
_TYPE_NAMES = {
    "string": (Text, 1),
    "varchar": (Text, 1),
    "text": (Text, 1),
    "char": (Text, 1),
    "character": (Text, 1),
    "nchar": (Text, 1),
    "nvarchar": (Text, 1),
    "bigint": (Integer, 0),
    "integer": (Integer, 0),
    "int": (Integer, 0),
    "smallint": (Integer, 0),
    "tinyint": (Integer, 0),
    "byteint": (Integer, 0),
    "double": (Float, 0),
    "doubleprecision": (Float, 0),
    "float": (Float, 0),
    "real": (Float, 0),
    "decimal": (Number, 2),
    "number": (Number, 2),
    "numeric": (Number, 2),
    "date": (Date, 0),
    "timestamp_ntz": (Timestamp, 1),
    "timestamp": (Timestamp, 1),
    "datetime": (Timestamp, 1),
    "timestamp_ltz": (Instant, 1),
    "boolean": (Boolean, 0),
    "variant": (Variant, 0),
}
# These types default to a length of 1. Values are never padded.
_FIXED_TEXT_NAMES = ("char", "character", "nchar")


def parse_column_type(type_string: str, format: str | None = None) -> ColumnType:
    """Parse a type declaration such as ``VARCHAR(20)``, ``decimal(12,2)`` or ``DATE``."""
    match = re.fullmatch(
        r"(\w+)(?:\((\d+(?:,\d+)*)\))?", type_string.replace(" ", "").lower()
    )
    if not match or match[1] not in _TYPE_NAMES:
        raise SpecError(f"unknown column type {type_string!r}")
    type_class, max_args = _TYPE_NAMES[match[1]]
    args = [int(arg) for arg in match[2].split(",")] if match[2] else []
    if len(args) > max_args:
        raise SpecError(f"column type {type_string!r} has too many arguments")
    if issubclass(type_class, Temporal):
        return type_class(format, *args)
    if format is not None:
        raise SpecError(f"column type {type_string!r} takes no format")
    return Text(1) if match[1] in _FIXED_TEXT_NAMES and not args else type_class(*args)


def is_numeric_string(text: Column) -> Column:
    """Return whether the string is a plain decimal number, ignoring leading and trailing spaces."""
    return regexp_full_match(text, f" *{NUMBER_PATTERN} *")


def extract_cast_error_message(error: BaseException) -> str | None:
    """Return the message of the ``strict`` cast that failed a Spark job, or None for any other error."""
    match = (
        _CAST_ERROR_PATTERN.search(str(error))
        if "USER_RAISED_EXCEPTION" in str(error)
        else None
    )
    return match[0] if match else None
