"""Reports on the rows that incremental loads append or skip based on their high-water marks."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import arrivals, incremental
from tidemark.operators.cleaning import clean
from tidemark.operators.frames import labelled, union_all
from tidemark.plans.loader import LoadResult, get_incremental_rows
from tidemark.rentals.loading.tables import load_two_years
from tidemark.rentals.raw import (
    START_2025,
    RawTables,
    split_into_deliveries,
    create_empty_zones,
)
from tidemark.rentals.tables import INCREMENTAL_TABLES, LANDED_AT, RENTALS, WORK_ORDER
from tidemark.session import run_concurrently
from tidemark.specs import TableSpec

LOOKBACK_DAYS = (1, 3, 7, 30, 90, 365)


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incremental table's high-water mark after a full load. A future-dated mark blocks later appends."""
    raw = RawTables(spark, folder)
    return union_all(
        raw.cleaned(spec.name).agg(
            F.lit(spec.name).alias("table_name"),
            incremental.high_water_mark(F.col(spec.change_column)).alias(
                "high_water_mark"
            ),
        )
        for spec in INCREMENTAL_TABLES
    )


def filter_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw work order rows that the next load would append to a table of rows that landed before 2025."""
    raw = RawTables(spark, folder)
    watermark = incremental.read_watermark(
        clean(raw.before(START_2025)(WORK_ORDER), WORK_ORDER), WORK_ORDER
    )
    incremental_df = get_incremental_rows(
        create_empty_zones(spark), WORK_ORDER, raw.of, raw.of(WORK_ORDER), watermark
    )
    return incremental_df.select("wo_id", "updated_at", LANDED_AT)


def high_water_marks(
    spark: SparkSession, folder: str, loaded_on: date = START_2025
) -> DataFrame:
    """Report each incremental table's high-water mark as of ``loaded_on`` and the rows it would append or skip.

    This is a dry run of the next load. Each pending row is counted once as new, tied, late or untimed (null change
    timestamp). Only new rows would be written.
    """
    raw = RawTables(spark, folder)

    def preview_next_load(spec: TableSpec) -> DataFrame:
        target_df, pending_df = split_into_deliveries(
            raw.cleaned(spec.name, keep=[LANDED_AT]), loaded_on
        )
        return incremental.preview_increment(target_df, pending_df, spec)

    return union_all(
        run_concurrently(
            spark, [partial(preview_next_load, spec) for spec in INCREMENTAL_TABLES]
        )
    )


def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and records missing after two yearly loads, by incremental table and change month.

    A record is missing if none of its versions reached the target. Rows with a null change timestamp are grouped
    separately.
    """
    raw = RawTables(spark, folder)
    results = load_two_years(
        create_empty_zones(spark), raw, [spec.name for spec in INCREMENTAL_TABLES]
    )

    def reconcile_table(result: LoadResult) -> DataFrame:
        monthly_df = incremental.reconcile(
            raw.cleaned(result.table), result.target, RENTALS.table(result.table)
        )
        return labelled(monthly_df, table_name=result.table)

    return union_all(
        run_concurrently(
            spark, [partial(reconcile_table, result) for result in results]
        )
    )


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays and the number of rows behind the high-water mark, by incremental table and landing month.

    Shows whether a table is safe to load append-only or needs a lookback window, a merge or streaming. Delay is the
    time from a row's change to its landing, in whole seconds, and can be negative.
    """
    return arrivals.arrival_delays(_read_arrival_times(spark, folder))


def lookback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows behind the high-water mark that each lookback window would recover, by incremental table.

    A longer window compares more rows on every load, so this shows the point of diminishing returns.
    """
    return arrivals.lookback_coverage(_read_arrival_times(spark, folder), LOOKBACK_DAYS)


def future_change_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows dated more than a day in the future and the valid rows skipped as a result, by incremental table.

    Clock skew in a single source can stop a table from receiving new rows while its loads continue to succeed.
    """
    return arrivals.future_dated_changes(_read_arrival_times(spark, folder))


def _read_arrival_times(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return union_all(
        raw.of(spec).select(
            F.lit(spec.name).alias("table_name"),
            LANDED_AT,
            F.col(spec.watermark).alias("changed_at"),
        )
        for spec in INCREMENTAL_TABLES
    )
