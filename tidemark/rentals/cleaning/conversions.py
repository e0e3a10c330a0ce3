"""Type conversion reports, and per-value cast previews for the manually maintained text import of properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.casts import (
    ColumnType,
    Date,
    Float,
    Integer,
    Number,
    Text,
    Timestamp,
)
from tidemark.operators.diagnostics import (
    build_conversion_report,
    compute_rounding_losses,
)
from tidemark.operators.frames import labelled, union_all
from tidemark.rentals.raw import RawTables
from tidemark.rentals.tables import PROPERTY, RENTALS


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the imported values that would fail a strict load, by column and reason.

    A strict load stops at the first invalid value. This report counts each invalid value once without raising.
    """
    return build_conversion_report(
        RawTables(spark, folder).read("PROPERTY_IMPORT"), PROPERTY
    )


def rounding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values changed by rounding in each rounded column of the five tables, with totals before and after.

    The two control totals explain why sums in the cleaned zone differ from those of the source system.
    """
    raw_tables = RawTables(spark, folder)
    return union_all(
        labelled(
            compute_rounding_losses(raw_tables.of(spec), spec), table_name=spec.name
        )
        for spec in RENTALS.tables
    )


def cast_varchar(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported market code to a string of at most ten characters."""
    return _preview_cast(spark, folder, "mkt_cd", Text(10))


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported square footage to an integer."""
    return _preview_cast(spark, folder, "sqft", Integer())


def cast_float(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported bathroom count to a floating-point number."""
    return _preview_cast(spark, folder, "bath_cnt", Float())


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported list price to a decimal rounded to cents."""
    return _preview_cast(spark, folder, "list_price", Number(12, 2))


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported creation time to a date."""
    return _preview_cast(spark, folder, "created_dt", Date())


def cast_timestamp_ntz(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each imported update time to a timestamp without time zone."""
    return _preview_cast(spark, folder, "updated_dt", Timestamp())


def _preview_cast(
    spark: SparkSession, folder: str, column: str, target_type: ColumnType
) -> DataFrame:
    """Return each raw string with its converted value, or with null and the failure reason if it is invalid."""
    raw_text = F.col(column)
    failure_reason = target_type.fault(raw_text, StringType())
    return (
        RawTables(spark, folder)
        .read("PROPERTY_IMPORT")
        .select(
            "prop_id",
            raw_text.alias("raw_text"),
            F.when(
                failure_reason.isNull(), target_type.convert(raw_text, StringType())
            ).alias("converted"),
            failure_reason.alias("fault"),
        )
    )
