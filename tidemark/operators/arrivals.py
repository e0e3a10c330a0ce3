"""How rows arrive, and what a high-water mark makes of that.

Every function takes ``arrivals`` with the columns ``table_name``, ``landed_at`` and ``changed_at``, and ignores rows
without a landing time. A row meets the mark that a load after every delivery would have reached: the greatest change
time that landed strictly before it. It is *behind the mark*, and so skipped, unless it is newer than that.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import (
    hour_of,
    truncate_to_month,
    whole_seconds_between,
)
from tidemark.operators.frames import unpivot_columns
from tidemark.operators.ordered import Ordering, compute_exact_quantiles
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize


def arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Per table and month of landing: the exact quantiles of how late rows land, and how many are behind the mark."""
    landed = F.col("landed_at")
    changed = F.col("changed_at")
    month = ["table_name", "landed_month"]
    histogram = (
        _with_watermarks(arrivals)
        .withColumns(
            {
                "landed_month": truncate_to_month(landed),
                "delay": whole_seconds_between(changed, landed),
            }
        )
        .groupBy(*month, "delay")
        .agg(
            F.count("*").alias("count"),
            F.count_if(changed <= F.col("mark")).alias("behind"),
        )
    )
    delays = materialize(histogram, "arrival-delays").read()

    totals = delays.groupBy(*month).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("delay"), F.col("count")).otherwise(0)).alias(
            "untimed_rows"
        ),
        F.sum("behind").alias("behind_mark_rows"),
    )
    positions = {
        "median_delay_seconds": lambda total: total - F.floor(total / 2),
        "p99_delay_seconds": lambda total: total - F.floor(total / 100),
    }
    return totals.join(
        compute_exact_quantiles(
            delays.filter(F.isnotnull("delay")), month, "delay", positions
        ),
        month,
        "left",
    )


def lookback_coverage(arrivals: DataFrame, lookback_days: Sequence[int]) -> DataFrame:
    """Per table and look-back: the rows behind the mark, and those that a load looking that far back would recover."""
    changed, mark = F.col("changed_at"), F.col("mark")
    recovered = {
        days: F.count_if((changed <= mark) & (changed > mark - timedelta(days)))
        for days in lookback_days
    }
    counts = (
        _with_watermarks(arrivals)
        .groupBy("table_name")
        .agg(
            F.count_if(changed <= mark).alias("behind_mark_rows"),
            *(count.alias(f"within_{days}") for days, count in recovered.items()),
        )
    )
    per_lookback = {days: F.col(f"within_{days}") for days in recovered}
    return unpivot_columns(
        counts,
        per_lookback,
        "lookback_days",
        "recovered_rows",
        keep=["table_name", "behind_mark_rows"],
    )


def future_dated_changes(
    arrivals: DataFrame, tolerance: timedelta = timedelta(days=1)
) -> DataFrame:
    """Per table: the rows dated further than ``tolerance`` after their own landing, and the harm they do.

    One such row pushes the mark into the future. ``blocked_rows`` counts the properly dated rows that landed while
    it was there, all of which an incremental load skips without any error.
    """
    landed = F.col("landed_at")
    changed = F.col("changed_at")
    is_future = changed > landed + tolerance
    mark_is_future = F.col("mark") > landed + tolerance
    return (
        _with_watermarks(arrivals)
        .groupBy("table_name")
        .agg(
            F.count_if(is_future).alias("future_rows"),
            F.min(F.when(is_future, landed)).alias("first_landed_at"),
            F.max(F.when(is_future, changed)).alias("furthest_change"),
            F.count_if(mark_is_future & ~is_future).alias("blocked_rows"),
        )
    )


def _with_watermarks(arrivals: DataFrame) -> DataFrame:
    """Add the ``mark`` that each row meets; null for a table's first delivery."""
    rows = arrivals.filter(F.isnotnull("landed_at"))
    delivery = ["table_name", "landed_at"]
    deliveries = rows.groupBy(*delivery).agg(F.max("changed_at").alias("newest"))
    by_landing = Ordering(["table_name"], ["landed_at"], "hour")
    marks = by_landing.max_before(
        deliveries.withColumn("hour", hour_of(F.col("landed_at"))),
        F.col("newest"),
        "mark",
    )
    # Written down, the marks have a known size. If deliveries are few, the rows are then joined without a shuffle.
    return salted_join(
        rows,
        materialize(marks.select(*delivery, "mark"), "marks").read(),
        delivery,
        "left",
    )
