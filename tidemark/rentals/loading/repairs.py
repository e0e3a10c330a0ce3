"""Backfills, rollbacks and maintenance for incrementally loaded tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.frames import union_all
from tidemark.operators.incremental import high_water_mark
from tidemark.plans.loader import append_delivery, load_tables
from tidemark.plans.upkeep import backfill, recluster, refresh_derived_column, roll_back
from tidemark.rentals.raw import (
    END_2025,
    MID_2025,
    START_2025,
    RawTables,
    split_into_deliveries,
    create_empty_zones,
)
from tidemark.rentals.tables import INSPECTION, LEASE, WORK_ORDER
from tidemark.sources.zones import RawSource
from tidemark.specs.batch import Batch

LOOKBACK = timedelta(days=30)


def backfill_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the inspections that two incremental loads skipped for late, tied or null timestamps.

    Rows are compared on all cleaned columns, preserving duplicates, so a row sent three times and stored once is added
    twice. The resulting table matches a full refresh without rewriting any existing rows.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    load_tables(zones, Batch("b1"), [INSPECTION.name], source=raw.before(MID_2025))
    load_tables(zones, Batch("b2"), [INSPECTION.name], source=raw.of)
    backfill(zones, INSPECTION.name, raw.of, Batch("backfill"))
    return (
        zones.cleaned(INSPECTION.name)
        .read()
        .filter("batch_id = 'backfill'")
        .select(*INSPECTION.targets, "batch_id")
    )


def load_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspections after a full load and an append with a 30-day lookback from the high-water mark.

    The lookback picks up tied and moderately late rows without creating duplicates, and compares only a month of data.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    load_tables(zones, Batch("b1"), [INSPECTION.name], source=raw.before(START_2025))
    backfill(zones, INSPECTION.name, raw.of, Batch("b2"), LOOKBACK)
    return zones.cleaned(INSPECTION.name).read().select(*INSPECTION.targets, "batch_id")


def rollback_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Report the work order row count and high-water mark after each step: two loads, a rollback and a third load.

    The rollback deletes the second load's rows by batch ID. This also rewinds the high-water mark, so the next load
    picks them up again.
    """
    raw = RawTables(spark, folder)
    zones = create_empty_zones(spark)

    def load_batch(batch_id: str, source: RawSource) -> int:
        return load_tables(zones, Batch(batch_id), [WORK_ORDER.name], source=source)[
            0
        ].rows_loaded

    def summarize_step(step: int, row_change: int) -> DataFrame:
        target_df = zones.cleaned(WORK_ORDER.name).read()
        return target_df.agg(
            F.lit(step).alias("step"),
            F.lit(row_change).cast("bigint").alias("row_change"),
            F.count("*").alias("target_rows"),
            high_water_mark(F.col(WORK_ORDER.change_column)).alias("high_water_mark"),
        )

    return union_all(
        [
            summarize_step(1, load_batch("b1", raw.before(START_2025))),
            summarize_step(2, load_batch("b2", raw.before(MID_2025))),
            summarize_step(3, -roll_back(zones, WORK_ORDER.name, "b2")),
            summarize_step(4, load_batch("b3", raw.of)),
        ]
    )


def refresh_active_lease_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leases whose active flag, set at the start of 2025, changes when recomputed at year end.

    Appends never update existing rows, so an expired lease stays flagged as active until this runs. The refresh reads
    only the target table and evaluates each stored version independently.
    """
    zones = create_empty_zones(spark)
    load_tables(
        zones,
        Batch(run_date=START_2025),
        [LEASE.name],
        source=RawTables(spark, folder).of,
    )
    changed_df = refresh_derived_column(zones, LEASE.name, "is_active_lease", END_2025)
    return changed_df.select(
        "lease_id",
        "modified_timestamp",
        "lease_start_date",
        "lease_end_date",
        "is_active_lease",
    )


def recluster_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recluster the work orders after three appends and report row count, total cost and file count by creation date.

    Each append spans all dates. After the rewrite, files cover consecutive date ranges, so a date range filter reads
    only a few of them.
    """
    zones = create_empty_zones(spark)
    for batch_number, delivery_df in enumerate(
        split_into_deliveries(
            RawTables(spark, folder).of(WORK_ORDER), START_2025, MID_2025
        ),
        1,
    ):
        append_delivery(zones, WORK_ORDER.name, delivery_df, Batch(f"b{batch_number}"))
    table = zones.cleaned(WORK_ORDER.name)
    recluster(table)
    grouped_by_date = table.read().groupBy("created_date")
    return grouped_by_date.agg(
        F.count("*").alias("row_count"),
        F.sum("actual_cost_usd").alias("actual_cost_total"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )
