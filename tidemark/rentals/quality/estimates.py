"""Approximate data quality metrics from sketches and samples, for use between full check runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import truncate_to_month
from tidemark.operators import sketches
from tidemark.operators.frames import labelled, union_all
from tidemark.rentals.raw import RawTables, create_empty_zones
from tidemark.rentals.tables import LANDED_AT, PROPERTY, RENTALS, WORK_ORDER
from tidemark.specs import Range, RowCheck, TableSpec, rules_of

# Columns that tend to be skewed by catch-all IDs and placeholder contact values.
SKEW_PRONE_COLUMNS = {
    "WORK_ORDER": ["PROPERTY_ID", "VENDOR_ID"],
    "LEASE": ["PROPERTY_ID"],
    "RESIDENT": ["EMAIL_ADDRESS"],
}


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct ID counts per table and landing month from stored HLL sketches.

    Sketches are mergeable, so adding a month only scans that month's rows. The standard error is under 1%.
    """
    raw = RawTables(spark, folder)
    sketch_table = create_empty_zones(spark).audit_table("KEY_SKETCHES")

    def build_monthly_sketches(spec: TableSpec) -> DataFrame:
        month = truncate_to_month(F.col(LANDED_AT)).alias("landed_month")
        df = raw.cleaned(spec.name, keep=[month]).dropna(subset="landed_month")
        return labelled(
            sketches.build_hll_sketches(df, ["landed_month"], spec.record_id),
            table_name=spec.name,
        )

    sketch_table.append(union_all(map(build_monthly_sketches, RENTALS.tables)))
    estimates_df = sketches.estimate_distinct_counts(
        sketch_table.read(), ["table_name"], "landed_month"
    )
    return estimates_df.withColumnsRenamed(
        {"in_period": "month_ids", "to_date": "ids_to_date"}
    )


def approx_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each column with a range rule, to help tune its bounds.

    Each estimate is an actual column value, with a relative rank error of at most 1/5,000.
    """
    raw = RawTables(spark, folder)

    def estimate_table_quantiles(spec: TableSpec) -> DataFrame:
        columns = [rule.check.subject for rule in rules_of([spec], Range)]
        df = sketches.estimate_quantiles(
            raw.cleaned(spec.name), columns, {"p01": 0.01, "p50": 0.5, "p99": 0.99}
        )
        return labelled(df, table_name=spec.name)

    return union_all(map(estimate_table_quantiles, RENTALS.tables))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that account for roughly 1% or more of a key or contact column.

    These are catch-all IDs and placeholders, which distort reports and skew joins. Email addresses appear as hashes.
    """
    raw = RawTables(spark, folder)
    return union_all(
        labelled(
            sketches.find_frequent_values(raw.cleaned(table), columns), table_name=table
        )
        for table, columns in SKEW_PRONE_COLUMNS.items()
    )


def approx_orphan_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen work orders for orphaned property IDs using a stored Bloom filter.

    A few orphans may be missed, but no valid ID is flagged. The filter takes about two bytes per property, so the
    largest table is screened without joining to the property table.
    """
    raw = RawTables(spark, folder)
    bloom_table = create_empty_zones(spark).audit_table("PROPERTY__KEY_FILTER")
    sketches.write_bloom_filter(bloom_table, raw.cleaned(PROPERTY.name), "property_id")
    return sketches.screen_orphans(
        raw.cleaned(WORK_ORDER.name), "property_id", bloom_table.read()
    )


def sampled_quality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate row-level rule failures for work orders from a deterministic 10% sample.

    Use this to preview rules that are expensive to evaluate. The same files always produce the same sample.
    """
    raw = RawTables(spark, folder)
    orders_df = raw.cleaned(
        WORK_ORDER.name, keep=[raw.place(WORK_ORDER.name).alias("place")]
    )
    return sketches.estimate_failures_from_sample(
        orders_df, rules_of([WORK_ORDER], RowCheck), F.col("place")
    )
