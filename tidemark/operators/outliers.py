"""Outlier bounds computed by iterative sigma clipping.

Amounts are scaled to their smallest unit, such as cents, so sums use integer arithmetic. Comparisons for values
that fall on a bound are therefore exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import lookup, union_all
from tidemark.sources.scratch import WriteResult, materialize, temporary_tables


def compute_sigma_clipped_bounds(
    df: DataFrame,
    group_col: str,
    amount_col: str,
    sigmas: int = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Compute per-group statistics for the decimal column ``amount_col`` after iteratively removing outliers.

    Each pass removes the remaining values that lie strictly more than ``sigmas`` population standard deviations
    from their mean. Returns the group, the number of ``passes`` that removed values, the ``kept`` and ``removed``
    row counts, and the ``low``, ``high`` and ``mean`` of the retained values.

    The input is scanned once to build a histogram of distinct amounts. Each pass aggregates that histogram for
    the groups that still have outliers.
    """
    amount_type = df.schema[amount_col].dataType
    scale_factor = 10**amount_type.scale
    scaled_df = df.filter(F.isnotnull(amount_col)).withColumn(
        "units", (F.col(amount_col) * scale_factor).cast("bigint")
    )
    with temporary_tables(df.sparkSession) as write_temp:
        histogram = write_temp(scaled_df.groupBy(group_col, "units").count()).read()
        moments = materialize(
            _compute_clipped_moments(
                histogram, group_col, sigmas, max_passes, write_temp
            ),
            "moments",
        ).read()
    return moments.select(
        group_col,
        "passes",
        "kept",
        (F.col("initial") - F.col("kept")).alias("removed"),
        *(
            (F.col(bound).cast("decimal(19,0)") / scale_factor)
            .cast(amount_type)
            .alias(bound)
            for bound in ("low", "high")
        ),
        (F.col("total").cast("double") / F.col("kept") / scale_factor).alias("mean"),
    )


def _compute_clipped_moments(
    histogram: DataFrame,
    group_col: str,
    sigmas: int,
    max_passes: int,
    write_temp: Callable[..., WriteResult],
) -> DataFrame:
    """Return each group's moments after clipping, with its ``initial`` row count and number of ``passes``."""
    low, high, lower_bound, upper_bound = map(
        F.col, ("low", "high", "floor", "ceiling")
    )
    # Clamp the bounds to the range of the remaining values so that removed values cannot be included again.
    bounds = {
        "floor": F.greatest(low, _limit(-sigmas)),
        "ceiling": F.least(high, _limit(sigmas)),
    }
    has_outlier = (low < high) & ((low < lower_bound) | (high > upper_bound))

    moments = _compute_moments(histogram, [group_col]).withColumn(
        "initial", F.col("kept")
    )
    completed_dfs = []
    for num_passes in range(max_passes + 1):
        is_active = has_outlier & F.lit(num_passes < max_passes)
        group_stats = write_temp(
            moments.withColumns(bounds), going_on=F.count_if(is_active)
        )
        active_count = group_stats.metrics["going_on"]
        if active_count < group_stats.rows or not active_count:
            completed_dfs.append(
                group_stats.read()
                .filter(~is_active)
                .withColumn("passes", F.lit(num_passes))
            )
        if not active_count:
            break
        bounds_df = (
            group_stats.read()
            .filter(is_active)
            .select(group_col, "initial", lower_bound, upper_bound)
        )
        clipped_df = lookup(histogram, bounds_df, [group_col], "inner").filter(
            F.col("units").between(lower_bound, upper_bound)
        )
        moments = _compute_moments(clipped_df, [group_col, "initial"])
    return union_all(completed_dfs)


def _compute_moments(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute count, sum, min, max, standard deviation and ``spread`` (variance times count squared, an integer)."""
    weighted_units = F.col("units").cast("decimal(19,0)") * F.col("count")
    row_count = F.sum("count")
    total = F.sum(weighted_units)
    sum_squares = F.sum(weighted_units * F.col("units"))
    scaled_variance = F.try_multiply(sum_squares, row_count) - F.try_multiply(
        total, total
    )
    overflow_fallback = F.greatest(
        sum_squares.cast("double") * row_count - F.pow(total, 2), F.lit(0.0)
    )
    return histogram.groupBy(*group_cols).agg(
        row_count.alias("kept"),
        total.alias("total"),
        F.min("units").alias("low"),
        F.max("units").alias("high"),
        scaled_variance.alias("spread"),
        (
            F.sqrt(F.coalesce(scaled_variance.cast("double"), overflow_fallback))
            / row_count
        ).alias("deviation"),
    )


def _limit(sigmas: int) -> Column:
    """Return the outermost integer within ``sigmas`` standard deviations above the mean, or below it if negative.

    The nearest candidate is found in floating point, then checked with exact integer arithmetic. The check falls
    back to floating point if it overflows 38 digits.
    """
    bound = F.col("total").cast("double") / F.col("kept") + F.col("deviation") * sigmas
    candidate = F.round(bound).cast("bigint")
    direction = 1 if sigmas > 0 else -1
    distance = F.try_multiply(candidate.cast("decimal(38,0)"), "kept") - F.col("total")
    in_bounds = F.try_multiply(distance, distance) <= F.try_multiply(
        "spread", F.lit(sigmas**2)
    )
    return F.when(
        F.coalesce(in_bounds, (candidate - bound) * direction <= 0), candidate
    ).otherwise(candidate - direction)
