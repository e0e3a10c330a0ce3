"""Profile raw columns to infer their type and format and to detect PII.

A single scan aggregates each column into a few counts and sketches without shuffling the raw values. Only these
statistics, one row per column, are collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.casts import Float, Timestamp
from tidemark.functions.columns import regexp_full_match, named
from tidemark.operators.frames import labelled, union_all
from tidemark.operators.sketches import DISTINCT_SKETCH_BITS

# Proportion of values that must match for the rest to count as dirty data, when inferring a type and a check.
MAJORITY_THRESHOLD = 0.9
HIGH_MATCH_THRESHOLD = 0.97
# String columns with at most this proportion of non-integers are counts. Amounts have more and must keep decimals.
FRACTIONAL_VALUE_TOLERANCE = 0.01
# Minimum relative frequency of an accepted code. The sketch tracks ten times as many values as can reach it.
MIN_CODE_FREQUENCY = 0.005
MAX_TRACKED_VALUES = round(10 / MIN_CODE_FREQUENCY)
# Overlong strings fail a load, so VARCHAR limits leave this much headroom over the longest observed value.
VARCHAR_HEADROOM_FACTOR = 1.5
VARCHAR_LENGTHS = (10, 20, 30, 50, 100, 255, 1000, 4000)

_EMAIL_PATTERN = r"\s*[^@\s]+@[^@\s]+\.[^@\s]+\s*"
_PHONE_PATTERN = r"(?=.*[ ()+-])\+?[0-9(][0-9 ()-]{8,}(?: ?x[0-9]+)?"
_PII_COLUMN_PATTERN = re.compile(
    r"(first|last|middle|full|given|family|sur)_?(name|nm)|e_?mail|phone|ssn",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class ColumnStats:
    """Statistics for one raw column. Proportions are relative to its non-null values, and 0 if it has none.

    Attributes:
        filled: Number of non-null values.
        distinct: Approximate distinct count.
        numbers: Proportion that is or can be cast to a number; ``fractions`` is the non-integer proportion.
        moments: Proportion that is or can be cast to a timestamp; ``times`` is the proportion not at midnight.
        contacts: Proportion that looks like an email address or a phone number.
        usual: 5th and 95th percentiles of the numeric values.
        values: Most frequent strings with their counts.
        shapes: Most frequent string formats (every digit replaced by 0) with their counts.
    """

    table: str
    name: str
    raw_type: DataType
    rows: int = 0
    filled: int = 0
    distinct: int = 0
    longest: int = 0
    numbers: float = 0
    fractions: float = 0
    moments: float = 0
    times: float = 0
    contacts: float = 0
    usual: Sequence[float] = ()
    values: Sequence[tuple[str, int]] = ()
    shapes: Sequence[tuple[str, int]] = ()

    def is_filled(self, min_ratio: float) -> bool:
        """Return whether the column is non-null in at least ``min_ratio`` of the rows."""
        return self.filled > 0 and self.filled >= min_ratio * self.rows

    @property
    def is_personal(self) -> bool:
        return self.contacts >= 0.5 or bool(_PII_COLUMN_PATTERN.search(self.name))

    @property
    def cast(self) -> str | None:
        """The inferred target type in spec file syntax, or None to leave the column unchanged."""
        if isinstance(self.raw_type, DecimalType):
            return f"NUMBER({self.raw_type.precision},{self.raw_type.scale})"
        if isinstance(self.raw_type, NumericType):
            return "FLOAT" if isinstance(self.raw_type, FractionalType) else "INTEGER"
        if self.moments >= MAJORITY_THRESHOLD:
            return "TIMESTAMP_NTZ" if self.times > 0 else "DATE"
        if not isinstance(self.raw_type, StringType) or not self.filled:
            return None
        if self.numbers >= MAJORITY_THRESHOLD and not self.is_personal:
            if self.fractions <= FRACTIONAL_VALUE_TOLERANCE:
                return "INTEGER"
            digits = len(str(int(max(map(abs, self.usual)))))
            return f"NUMBER({digits + 6},2)" if digits <= 30 else "FLOAT"
        return next(
            (
                f"VARCHAR({limit})"
                for limit in VARCHAR_LENGTHS
                if limit >= VARCHAR_HEADROOM_FACTOR * self.longest
            ),
            "VARCHAR",
        )

    @property
    def codes(self) -> list[str]:
        """The frequent values, excluding case and whitespace variants. Empty unless they cover nearly all rows."""
        frequent = {
            value: count
            for value, count in self.values
            if count >= max(MIN_CODE_FREQUENCY * self.filled, 2)
        }
        if sum(frequent.values()) < HIGH_MATCH_THRESHOLD * self.filled:
            return []
        return sorted(
            value
            for value in frequent
            if (normalized := value.strip().upper()) == value
            or normalized not in frequent
        )

    @property
    def pattern(self) -> str | None:
        """A regex for IDs such as ``PR-000000001``, if most values differ only in their digits."""
        template, count = self.shapes[0] if self.shapes else ("", 0)
        if (
            count < MAJORITY_THRESHOLD * self.filled
            or "0" not in template
            or self.is_personal
            or "VARCHAR" not in (self.cast or "")
        ):
            return None
        return re.sub(
            "0+",
            lambda digits: f"[0-9]{{{len(digits[0])}}}",
            re.escape(template).replace(r"\-", "-"),
        )


def collect_column_stats(
    tables: Mapping[str, DataFrame],
) -> dict[str, list[ColumnStats]]:
    """Collect the column statistics for each table, in schema order."""
    values_df = union_all(
        labelled(
            df.select(F.inline(F.array(*map(_build_value_struct, df.schema)))),
            table=table,
        )
        for table, df in tables.items()
    )
    stats_by_column = {
        (row.table, row.name): row.asDict()
        for row in _aggregate_stats(values_df).collect()
    }

    def build_column_stats(table: str, field: StructField) -> ColumnStats:
        stats = stats_by_column.get(
            (table, field.name), {"table": table, "name": field.name}
        )
        return ColumnStats(
            raw_type=field.dataType,
            **{name: value for name, value in stats.items() if value},
        )

    return {
        table: [build_column_stats(table, field) for field in df.schema]
        for table, df in tables.items()
    }


def _build_value_struct(field: StructField) -> Column:
    """Build a struct with the value in its matching string, numeric or timestamp field and a hash for counting."""
    value = named(field.name)
    is_temporal = isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    )
    target_field = (
        "number"
        if isinstance(field.dataType, NumericType)
        else "moment" if is_temporal else "text"
    )
    field_types = {"text": "string", "number": "double", "moment": "timestamp_ntz"}
    return F.struct(
        F.lit(field.name).alias("name"),
        F.when(
            value.isNotNull(),
            F.xxhash64(value.cast("string") if target_field == "text" else value),
        ).alias("hash"),
        *(
            (value if name == target_field else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        ),
    )


def _aggregate_stats(values_df: DataFrame) -> DataFrame:
    text = F.col("text")
    number = F.col("number")
    timestamp = F.col("moment")
    non_null_count = F.count("hash")
    # Strings that start with a letter cannot be numbers, timestamps or phone numbers, so skip those regexes.
    candidate_text = F.when(text < "A", text)
    parsed_df = values_df.withColumns(
        {
            "number": F.coalesce(number, Float().convert(candidate_text, StringType())),
            "moment": F.coalesce(
                timestamp, Timestamp().convert(candidate_text, StringType())
            ),
        }
    )
    is_phone = (
        number.isNull()
        & timestamp.isNull()
        & regexp_full_match(candidate_text, _PHONE_PATTERN)
    )

    def match_ratio_expr(condition: Column) -> Column:
        return F.try_divide(F.count_if(condition), non_null_count)

    def top_k_expr(value: Column, k: int) -> Column:
        top_values = F.call_function(
            "approx_top_k", value, F.lit(k + 1), F.lit(MAX_TRACKED_VALUES)
        )
        return F.filter(top_values, lambda entry: entry["item"].isNotNull())

    return parsed_df.groupBy("table", "name").agg(
        F.count("*").alias("rows"),
        non_null_count.alias("filled"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", DISTINCT_SKETCH_BITS)).alias(
            "distinct"
        ),
        F.max(F.length(text)).alias("longest"),
        match_ratio_expr(number.isNotNull()).alias("numbers"),
        match_ratio_expr(number != F.rint(number)).alias("fractions"),
        match_ratio_expr(timestamp.isNotNull()).alias("moments"),
        match_ratio_expr(timestamp != timestamp.cast("date")).alias("times"),
        match_ratio_expr(
            (text.contains("@") & regexp_full_match(text, _EMAIL_PATTERN)) | is_phone
        ).alias("contacts"),
        F.percentile_approx(
            F.when(F.abs(number) < float("inf"), number), [0.05, 0.95], 1000
        ).alias("usual"),
        top_k_expr(text, round(1 / MIN_CODE_FREQUENCY)).alias("values"),
        top_k_expr(F.regexp_replace(text, "[1-9]", "0"), 1).alias("shapes"),
    )
