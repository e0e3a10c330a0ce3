"""Maintenance reports: vendor performance, backlog, status durations, inspection follow-ups and lease attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import seconds_between
from tidemark.operators.intervals import (
    join_covering_ranges,
    compute_daily_balance,
    join_next_event,
)
from tidemark.operators.versions import build_scd2_history
from tidemark.rentals.raw import END_2025, START_2024, RawTables
from tidemark.rentals.tables import INSPECTION, LEASE, WORK_ORDER


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize completion times, costs and cost overruns of completed work orders per vendor.

    The median is exact. Orders with a negative duration are included in cost metrics but not in duration metrics.
    """
    columns = (
        "vendor_id",
        "work_order_status",
        "days_to_complete",
        "actual_cost_usd",
        "cost_variance_usd",
    )
    completed_df = (
        RawTables(spark, folder)
        .current(WORK_ORDER, *columns)
        .filter("work_order_status = 'COMPLETED'")
    )
    duration = F.when(F.col("days_to_complete") >= 0, F.col("days_to_complete"))
    # A per-vendor histogram of durations is enough for an exact median, and its size is bounded by the date range.
    histogram_df = completed_df.groupBy("vendor_id", duration.alias("days")).agg(
        F.count("*").alias("orders"),
        F.sum("actual_cost_usd").alias("cost"),
        F.sum("cost_variance_usd").alias("variance"),
        F.count_if(F.col("cost_variance_usd") > 0).alias("overruns"),
    )

    days = F.col("days")
    order_count = F.col("orders")
    window = Window.partitionBy("vendor_id")
    duration_count = F.sum(F.when(days.isNotNull(), order_count))
    cumulative_df = histogram_df.withColumns(
        {
            "at_most_as_long": duration_count.over(window.orderBy(days)),
            "half": duration_count.over(window) / 2,
        }
    )
    lower_median = F.min(F.when(F.col("at_most_as_long") >= F.col("half"), days))
    upper_median = F.min(F.when(F.col("at_most_as_long") > F.col("half"), days))
    return cumulative_df.groupBy("vendor_id").agg(
        F.sum(order_count).alias("completed_orders"),
        (F.sum(days * order_count) / duration_count).alias("avg_days"),
        ((lower_median + upper_median) / 2).alias("median_days"),
        F.sum("cost").cast("decimal(20,2)").alias("actual_cost_total"),
        F.sum("variance").cast("decimal(21,2)").alias("variance_total"),
        F.sum("overruns").alias("overrun_orders"),
    )


def work_order_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = START_2024,
    last_day: date = END_2025,
) -> DataFrame:
    """Count opened, completed and still-open work orders per market and day over a date range.

    Days with no activity are included, so the series can be charted directly. Cancelled orders and orders with invalid
    dates are excluded.
    """
    raw = RawTables(spark, folder)
    created = F.col("created_date")
    completed = F.col("completed_date")
    orders_df = raw.current(
        WORK_ORDER, "property_id", "work_order_status", "created_date", "completed_date"
    ).filter(
        ~F.col("work_order_status").eqNullSafe("CANCELLED")
        & (F.coalesce(completed, created) >= created)
    )
    # Pre-aggregate to limit join skew: the date range bounds a property's rows, even if it has a third of all orders.
    per_property_df = orders_df.groupBy("property_id", created, completed).count()
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    open_close_events = F.stack(F.lit(2), created, count, zero, completed, zero, count)
    events_df = (
        per_property_df.join(raw.markets(), "property_id", "left")
        .select("market_code", open_close_events.alias("day", "opened", "closed"))
        .dropna(subset="day")
    )
    backlog_df = compute_daily_balance(events_df, "market_code", first_day, last_day)
    return backlog_df.withColumnsRenamed(
        {"day": "backlog_date", "closed": "completed", "open": "open_orders"}
    )


def work_order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Count each work order status transition, with the average and maximum hours spent in the prior status.

    This highlights bottlenecks. Durations start at the first version with a status, so other edits do not reset them.
    """
    history_df = build_scd2_history(
        RawTables(spark, folder).of(WORK_ORDER), WORK_ORDER, ["work_order_status"]
    )
    seconds = seconds_between(F.col("valid_from"), F.col("valid_to"))
    return (
        history_df.dropna(subset="valid_to")
        .withColumns(
            {
                "from_status": F.col("work_order_status"),
                "to_status": F.col("next_state.work_order_status"),
            }
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            (F.sum(seconds).cast("double") / F.count("*") / 3600).alias("avg_hours"),
            (F.max(seconds).cast("double") / 3600).alias("max_hours"),
        )
    )


def failed_inspection_followups(
    spark: SparkSession, folder: str, within_days: int = 30
) -> DataFrame:
    """Join each failed inspection to the first work order opened at its property within ``within_days``, if any.

    Unmatched inspections indicate properties that still need attention. A work order opened on the same day counts.
    """
    raw = RawTables(spark, folder)
    inspections_df = raw.current(
        INSPECTION, "property_id", "inspection_date", "pass_fail_indicator"
    )
    failed_df = inspections_df.filter("pass_fail_indicator = 'FAIL'").drop(
        "pass_fail_indicator"
    )
    orders_df = raw.current(WORK_ORDER, "property_id", "created_date")
    joined_df = join_next_event(
        failed_df,
        "inspection_date",
        orders_df,
        "property_id",
        "created_date",
        "work_order_id",
        within_days,
    )
    return joined_df.withColumnRenamed("days_until", "days_to_followup")


def work_order_lease_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each work order to the latest lease covering its property on the creation date, and count such leases.

    This separates repairs during a tenancy from repairs at a vacant property, which have no matching lease.
    """
    raw = RawTables(spark, folder)
    range_cols = ("property_id", "lease_start_date", "lease_end_date")
    orders_df = raw.current(WORK_ORDER, "property_id", "created_date")
    leases_df = raw.current(LEASE, *range_cols)
    joined_df = join_covering_ranges(
        orders_df,
        "created_date",
        leases_df,
        *range_cols,
        ranking=["lease_start_date", "lease_id"],
    )
    return joined_df.select(
        *orders_df.columns, F.col("covering").alias("covering_leases"), "best.lease_id"
    )
