"""Property reports: history, current state and inspections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import (
    get_current_records,
    diff_snapshots,
    build_scd2_history,
)
from tidemark.rentals.raw import END_2025, START_2025, RawTables, create_empty_zones
from tidemark.rentals.tables import INSPECTION, LEASE, PROPERTY, RESIDENT, WORK_ORDER

UNFINISHED_STATUSES = ("OPEN", "IN_PROGRESS", "ON_HOLD")


def property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the SCD Type 2 history of each property's market, status and price.

    Supports point-in-time queries: ``valid_from`` is inclusive, ``valid_to`` is exclusive, and there are no gaps.
    Late-arriving versions are ordered by their change timestamp.
    """
    tracked_cols = ["market_code", "property_status", "list_price_usd"]
    history_df = build_scd2_history(
        RawTables(spark, folder).of(PROPERTY), PROPERTY, tracked_cols
    )
    history_table = create_empty_zones(spark).side_table("PROPERTY__HISTORY")
    history_table.replace(
        history_df.drop("next_state").withColumn("is_current", F.isnull("valid_to"))
    )
    return history_table.read()


def property_snapshot_diff(
    spark: SparkSession, folder: str, since: date = START_2025
) -> DataFrame:
    """Return the properties that a refresh would insert or update in the snapshot as of ``since``.

    Use this to review a refresh before applying it. A newer change timestamp alone does not count as a change.
    """
    raw = RawTables(spark, folder)
    compare_cols = [
        name
        for name in PROPERTY.targets
        if name not in (*PROPERTY.key, PROPERTY.change_column)
    ]
    old_df = get_current_records(raw.before(since)(PROPERTY), PROPERTY)
    return diff_snapshots(
        old_df, raw.current(PROPERTY), PROPERTY.key, compare_cols
    ).select(
        "property_id",
        "change_type",
        "changed_columns",
        F.col("old.updated_at").alias("old_updated_at"),
        F.col("new.updated_at").alias("new_updated_at"),
    )


def property_overview(
    spark: SparkSession, folder: str, as_of: date = END_2025
) -> DataFrame:
    """Summarize each property's residents, leases active on ``as_of``, work orders and latest inspection.

    Each table is aggregated to one row per property before joining, so join fan-out cannot inflate the counts.
    """
    raw = RawTables(spark, folder)
    join_key = "property_id"
    residents_df = (
        raw.current(RESIDENT, join_key)
        .groupBy(join_key)
        .agg(F.count("*").alias("residents"))
    )
    leases_df = (
        raw.current(LEASE, join_key, "is_active_lease", run_date=as_of)
        .groupBy(join_key)
        .agg(F.count_if("is_active_lease").alias("active_leases"))
    )
    orders_df = (
        raw.current(WORK_ORDER, join_key, "work_order_status", "actual_cost_usd")
        .groupBy(join_key)
        .agg(
            F.count_if(F.col("work_order_status").isin(*UNFINISHED_STATUSES)).alias(
                "open_work_orders"
            ),
            F.sum("actual_cost_usd").alias("repair_cost_total"),
        )
    )
    inspections_df = (
        raw.current(INSPECTION, join_key, "inspection_date", "inspection_grade")
        .dropna(subset="inspection_date")
        .groupBy(join_key)
        .agg(
            F.max(
                F.struct("inspection_date", "inspection_id", "inspection_grade")
            ).alias("last")
        )
    )
    overview_df = raw.current(PROPERTY, "market_code", "property_status")
    for agg_df in (residents_df, leases_df, orders_df, inspections_df):
        overview_df = overview_df.join(agg_df, join_key, "left")
    metric_cols = (
        "residents",
        "active_leases",
        "open_work_orders",
        "repair_cost_total",
    )
    return overview_df.select(
        join_key,
        "market_code",
        "property_status",
        *(F.zeroifnull(name).alias(name) for name in metric_cols),
        F.col("last.inspection_date").alias("last_inspection_date"),
        F.col("last.inspection_grade").alias("last_grade"),
    )


def inspection_grades_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of each inspection grade per market and quarter.

    Each inspection is counted once, using its latest version and its property's current market. ``unscored`` counts
    the F grades caused by a missing score.
    """
    raw = RawTables(spark, folder)
    inspections_df = raw.current(
        INSPECTION,
        "property_id",
        "inspection_date",
        "overall_score",
        "inspection_grade",
    )
    quarter = F.trunc("inspection_date", "quarter").alias("quarter_start")
    per_property_df = inspections_df.groupBy(
        "property_id", quarter, "inspection_grade"
    ).agg(
        F.count("*").alias("inspections"),
        F.count_if(F.isnull("overall_score")).alias("unscored"),
    )
    grades_df = (
        per_property_df.join(raw.markets(), "property_id", "left")
        .groupBy("market_code", "quarter_start", "inspection_grade")
        .agg(
            F.sum("inspections").alias("inspections"),
            F.sum("unscored").alias("unscored"),
        )
    )
    total_inspections = F.sum("inspections").over(
        Window.partitionBy("market_code", "quarter_start")
    )
    return grades_df.withColumn("grade_share", F.col("inspections") / total_inspections)
