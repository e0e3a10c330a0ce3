"""Watermark filtering for incremental loads, and reconciliation to find the rows they skip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidemark.functions.calendar import truncate_to_month, timestamp_ntz_literal
from tidemark.functions.columns import named
from tidemark.operators.cleaning import mapped_column_expr
from tidemark.operators.frames import labelled, lookup, replicate_rows, union_all
from tidemark.sources.scratch import materialize
from tidemark.specs.tables import TableSpec

# Default watermark for a table with no change timestamps yet.
INITIAL_WATERMARK = "1900-01-01 00:00:00"


def high_water_mark(change_time: Column) -> Column:
    """Build an aggregate for the latest change timestamp, defaulting to ``INITIAL_WATERMARK``."""
    return F.coalesce(
        F.max(change_time).cast("timestamp_ntz"),
        timestamp_ntz_literal(INITIAL_WATERMARK),
    )


def read_watermark(target: DataFrame, spec: TableSpec) -> str:
    """Return a cleaned table's watermark as a string, to keep microseconds and avoid Python time zone conversion."""
    timestamps = target.select(F.col(spec.change_column).alias("time"))
    # Without its UTC offset, a zoned timestamp is ambiguous in the hour that repeats when daylight saving ends.
    is_tz_aware = isinstance(timestamps.schema["time"].dataType, TimestampType)
    watermark = (
        F.date_format(F.max("time"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
        if is_tz_aware
        else F.max("time").cast("string")
    )
    return timestamps.agg(watermark).collect()[0][0] or INITIAL_WATERMARK


def filter_after_watermark(
    raw_df: DataFrame, spec: TableSpec, watermark: str | Column
) -> DataFrame:
    """Keep raw rows whose parsed change timestamp is after the watermark, dropping equal, older and null ones.

    An unparseable timestamp fails the job, since its row would otherwise be skipped silently.
    """
    new_df = raw_df.filter(
        mapped_column_expr(spec.change_time, raw_df.schema, strict=True) > watermark
    )
    return (
        new_df.filter(named(spec.watermark_date) >= F.lit(watermark).cast("date"))
        if spec.watermark_date
        else new_df
    )


def preview_increment(
    target: DataFrame, pending_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return a one-row summary comparing the cleaned rows in ``pending_df`` with the target's watermark.

    Only ``new_rows`` would be appended; ``tied_rows``, ``late_rows`` and ``untimed_rows`` would be skipped.
    """
    change_time = F.col(spec.change_column)
    watermark_str, target_count = target.agg(
        high_water_mark(change_time).cast("string"), F.count("*")
    ).collect()[0]
    watermark = timestamp_ntz_literal(watermark_str)
    return pending_df.agg(
        F.lit(spec.name).alias("table_name"),
        F.lit(spec.change_column).alias("watermark_column"),
        watermark.alias("high_water_mark"),
        F.lit(target_count).cast("bigint").alias("target_rows"),
        F.count_if(change_time > watermark).alias("new_rows"),
        F.count_if(change_time == watermark).alias("tied_rows"),
        F.count_if(change_time < watermark).alias("late_rows"),
        F.count_if(change_time.isNull()).alias("untimed_rows"),
    )


def reconcile(source: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare cleaned source and target row counts by change month, and count IDs absent from the whole target."""
    record_id = F.col(spec.record_id).alias("record_id")
    month = truncate_to_month(F.col(spec.change_column)).alias("change_month")
    combined_df = labelled(source.select(record_id, month), stored=False).union(
        labelled(target.select(record_id, month), stored=True)
    )
    # Only this step shuffles all IDs. The monthly aggregation carries just the missing IDs, which are few.
    id_status = (
        combined_df.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(F.bool_or("stored").alias("stored"))
    )
    missing_ids = materialize(
        id_status.filter("NOT stored").selectExpr("record_id", "record_id AS lost_id"),
        "lost-records",
    )
    source_count = F.count_if(~F.col("stored"))
    target_count = F.count_if("stored")
    by_month = lookup(combined_df, missing_ids.read(), ["record_id"]).groupBy(
        "change_month"
    )
    monthly_counts = by_month.agg(
        source_count.alias("source_rows"),
        target_count.alias("target_rows"),
        (source_count - target_count).alias("missing_rows"),
        F.count_distinct("lost_id").alias("lost_ids"),
    )
    return monthly_counts.filter(F.col("source_rows") > 0)


def missing_rows(
    source: DataFrame, target: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the null-safe multiset difference: a row with n source and m target copies appears n - m times.

    Equivalent to ``exceptAll`` over the source's columns, but no single task has to emit all copies of a row.
    Columns in ``ignore`` must be functionally dependent on the others; they are not compared and keep their
    source values.
    """
    compare_cols = [name for name in source.columns if name not in ignore]
    signed_df = union_all(
        [
            labelled(source, _copies=1),
            labelled(target.select(*compare_cols), _copies=-1),
        ]
    )
    net_counts = signed_df.groupBy(*compare_cols).agg(
        F.sum("_copies").alias("_copies"), *(F.max(c).alias(c) for c in ignore)
    )
    return replicate_rows(net_counts, "_copies").select(*source.columns)
