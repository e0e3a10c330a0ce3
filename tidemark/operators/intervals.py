"""Per-key date and date range operations that avoid pairwise joins of a key's rows.

Rows are pre-aggregated to one per key and day, so window partition size is bounded by the number of calendar
days regardless of key skew. All ranges are inclusive at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import days_between
from tidemark.operators.frames import lookup, union_all
from tidemark.sources.scratch import materialize

# Sizes in days of the aligned blocks that ranges are split into. The long size is a multiple of the short one.
SHORT_BLOCK_DAYS = 128
LONG_BLOCK_DAYS = 4096


def filter_valid_ranges(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Keep rows whose key and dates are non-null and whose start is on or before their end."""
    return df.filter(F.isnotnull(key) & (F.col(start_col) <= F.col(end_col)))


def count_overlaps(df: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """Return each valid range with ``overlap_count``, the number of other ranges for its key that overlap it.

    Computed as the ranges started by its end date, minus those ended before its start date, minus itself.
    """
    ranges = materialize(
        filter_valid_ranges(df, key, start_col, end_col), "ranges"
    ).read()
    endpoints = ranges.select(
        key, F.posexplode(F.array(start_col, end_col)).alias("is_end", "day")
    )
    daily_counts = endpoints.groupBy(key, "day").agg(
        F.count("*").alias("edges"), F.sum("is_end").alias("ends")
    )
    window = Window.partitionBy(key).orderBy("day")
    running_totals = daily_counts.select(
        key,
        "day",
        F.sum(F.col("edges") - F.col("ends")).over(window).alias("_begun"),
        (F.sum("ends").over(window) - F.col("ends")).alias("_over"),
    )
    with_started = lookup(
        ranges,
        running_totals.select(key, F.col("day").alias(end_col), "_begun"),
        [key, end_col],
    )
    with_totals = lookup(
        with_started,
        running_totals.select(key, F.col("day").alias(start_col), "_over"),
        [key, start_col],
    )
    return with_totals.withColumn(
        "overlap_count", F.col("_begun") - F.col("_over") - 1
    ).drop("_begun", "_over")


def join_covering_ranges(
    events: DataFrame,
    date_col: str,
    ranges: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    ranking: Sequence[str],
) -> DataFrame:
    """Add to each event the count of ranges for its key that cover its date, and the ``best`` one by ``ranking``.

    Uses a binned range join. Ranges are split at calendar block boundaries, and identical segments are aggregated
    into one row with a count. Each distinct date joins only to the segments in its own block, so fan-out is bounded
    by the block size regardless of key skew. Long blocks limit a range spanning centuries to a few hundred segments.
    """
    valid_ranges = filter_valid_ranges(ranges, key, start_col, end_col).select(
        key,
        F.struct(*ranking).alias("best"),
        F.unix_date(start_col).alias("first"),
        F.unix_date(end_col).alias("last"),
    )
    is_full_block = F.col("last") - F.col("first") + 1 == LONG_BLOCK_DAYS
    segments = (
        _split_into_blocks(
            _split_into_blocks(valid_ranges, F.lit(LONG_BLOCK_DAYS)),
            F.when(is_full_block, LONG_BLOCK_DAYS).otherwise(SHORT_BLOCK_DAYS),
        )
        .groupBy(key, "days", "block", "first", "last")
        .agg(F.count("*").alias("covering"), F.max("best").alias("best"))
    )
    block_sizes = F.explode(F.lit([SHORT_BLOCK_DAYS, LONG_BLOCK_DAYS]))
    probes = (
        events.select(key, date_col).dropna().distinct().withColumn("days", block_sizes)
    )
    matches = (
        probes.withColumn("block", _block_index(F.unix_date(date_col)))
        .join(segments, ["block", "days", key])
        .filter(F.unix_date(date_col).between(F.col("first"), F.col("last")))
        .groupBy(key, date_col)
        .agg(F.sum("covering").alias("covering"), F.max("best").alias("best"))
    )
    return lookup(events, matches, [key, date_col]).fillna(0, ["covering"])


def join_next_event(
    df: DataFrame,
    date_col: str,
    events: DataFrame,
    key: str,
    event_date_col: str,
    event_id_col: str,
    within_days: int,
) -> DataFrame:
    """Forward as-of join each row to its key's first event 0 to ``within_days`` days later, adding ``days_until``.

    Same-day ties are broken by the lowest event ID. Both added columns are null if there is no match.
    """
    timeline = union_all(
        [
            events.select(key, F.col(event_date_col).alias(date_col), event_id_col),
            df.select(key, date_col),
        ]
    )
    by_day = timeline.dropna(subset=[key, date_col]).groupBy(key, date_col)
    daily_df = by_day.agg(
        F.min(event_id_col).alias(event_id_col),
        F.bool_or(F.isnull(event_id_col)).alias("asked"),
    )
    event = F.when(F.isnotnull(event_id_col), F.struct(date_col, event_id_col))
    next_event = F.last(event, ignorenulls=True).over(
        Window.partitionBy(key).orderBy(F.desc(date_col))
    )
    matches = (
        daily_df.withColumn("next", next_event)
        .filter("asked")
        .withColumn(
            "days_until", days_between(F.col(date_col), F.col("next")[date_col])
        )
        .filter(F.col("days_until") <= within_days)
        .select(
            key, date_col, F.col("next")[event_id_col].alias(event_id_col), "days_until"
        )
    )
    return lookup(df, matches, [key, date_col])


def compute_daily_balance(
    changes: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Count items ``opened``, ``closed`` and still ``open`` per key and day of a period, including inactive days.

    ``changes`` has the key, ``day``, ``opened`` and ``closed``. Changes before the period set its opening balance.
    """
    active_days = changes.groupBy(key, F.col("day").alias("active_day")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    # Fill date gaps: each active day covers the inactive days after it, and a key's first also covers those before it.
    active_day = F.col("active_day")
    window = Window.partitionBy(key).orderBy("active_day")
    balance_ranges = active_days.withColumns(
        {
            "open": F.sum(F.col("opened") - F.col("closed")).over(window),
            "since": F.greatest(
                F.when(F.row_number().over(window) > 1, active_day), F.lit(start_date)
            ),
            "until": F.least(
                F.date_sub(F.lead(active_day).over(window), 1), F.lit(end_date)
            ),
        }
    )
    daily_df = balance_ranges.filter("since <= until").withColumn(
        "day", F.explode(F.sequence("since", "until"))
    )
    return daily_df.select(
        key,
        "day",
        *(
            F.when(F.col("day") == active_day, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        F.when(F.col("day") >= active_day, F.col("open")).otherwise(0).alias("open"),
    )


def _block_index(epoch_day: Column) -> Column:
    """Return the index of the block containing ``epoch_day``, using the block size in the ``days`` column."""
    return F.floor(epoch_day / F.col("days"))


def _split_into_blocks(ranges: DataFrame, block_size: Column) -> DataFrame:
    """Explode each ``first``-to-``last`` range into one row per ``block_size``-day block, clipped to that block."""
    first, last = F.col("first"), F.col("last")
    segments = ranges.withColumn("days", block_size).withColumn(
        "block", F.explode(F.sequence(_block_index(first), _block_index(last)))
    )
    block_start = F.col("block") * F.col("days")
    block_end = block_start + F.col("days") - 1
    return segments.withColumns(
        {"first": F.greatest(first, block_start), "last": F.least(last, block_end)}
    )
