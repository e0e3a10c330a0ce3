"""Previews of mapped, masked, derived and lineage columns."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.cleaning import clean, prepare_load_rows
from tidemark.rentals.raw import END_2025, START_2026, RawTables
from tidemark.rentals.tables import (
    INSPECTION,
    LEASE,
    PROPERTY,
    RENTALS,
    RESIDENT,
    WORK_ORDER,
)
from tidemark.specs import Derived, TableSpec
from tidemark.specs.batch import Batch
from tidemark.specs.tables import RUN_DATE_COLUMN


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each property with cleaned column names and types."""
    return RawTables(spark, folder).cleaned(PROPERTY.name)


def mask_sha256(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resident's id with the SHA-256 hashes that mask their name and contact details."""
    masked_columns = [column.target for column in RESIDENT.mapped if column.mask]
    return (
        RawTables(spark, folder)
        .cleaned(RESIDENT.name)
        .select(*RESIDENT.key, *masked_columns)
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add two SQL-derived columns to work orders in a single projection, where the second depends on the first."""
    derived_columns = [
        Derived(
            "allowed_days",
            "CASE priority_cd WHEN 'P1' THEN 1 WHEN 'P2' THEN 3 WHEN 'P3' THEN 7 ELSE 30 END",
        ),
        Derived("finished_late", "days_to_complete > allowed_days"),
    ]
    spec = replace(WORK_ORDER, columns=[*WORK_ORDER.columns, *derived_columns])
    cleaned_df = clean(RawTables(spark, folder).of(spec), spec)
    return cleaned_df.select(
        "work_order_id",
        "priority_code",
        "days_to_complete",
        "allowed_days",
        "finished_late",
    )


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties with lineage columns, as batch ``b1`` would store them at the start of 2026."""
    batch = Batch("b1", START_2026, started_at=datetime(2026, 1, 1, tzinfo=UTC))
    return prepare_load_rows(
        RawTables(spark, folder).of(PROPERTY), PROPERTY, RENTALS.source_system, batch
    )


def days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed number of days from each work order's creation to its completion."""
    return _preview_derived_column(spark, folder, WORK_ORDER, "days_to_complete")


def amount_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work order's cost variance (actual minus estimated cost)."""
    return _preview_derived_column(spark, folder, WORK_ORDER, "cost_variance_usd")


def month_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lease's term as the number of month boundaries between its start and end dates."""
    return _preview_derived_column(spark, folder, LEASE, "lease_term_months")


def active_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each lease version is active on the last day of 2025."""
    return _preview_derived_column(spark, folder, LEASE, "is_active_lease")


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inspection's stored score and the grade derived from its unrounded score."""
    return _preview_derived_column(spark, folder, INSPECTION, "inspection_grade")


def _preview_derived_column(
    spark: SparkSession, folder: str, spec: TableSpec, target: str
) -> DataFrame:
    """Return a derived column with the table's key and its cleaned input columns."""
    input_columns = [
        name for name in spec.column(target).inputs if name != RUN_DATE_COLUMN
    ]
    return clean(RawTables(spark, folder).of(spec), spec, END_2025).select(
        *spec.key, *input_columns, target
    )
