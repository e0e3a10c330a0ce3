"""Window computations that tolerate arbitrary key skew.

A window partitioned by a key sends all of the key's rows to one task. An ``Ordering`` with a *slice*
column instead splits each key's rows into contiguous slices, processes them in parallel, and corrects for
slice boundaries using a few rows per slice. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators.frames import lookup
from tidemark.sources.scratch import materialize

HOT_KEY_ROWS = 20_000


@dataclass(frozen=True)
class Ordering:
    """A window definition partitioned by ``keys`` and sorted by ``order``, with nulls first.

    ``slice`` names a column that sorts the same way as ``order`` but at a coarser granularity, such as the hour of
    a timestamp. Without it, each key is processed by a single task, so every key must be known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: str | None = None

    def neighbours(
        self,
        df: DataFrame,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that lag or lead by at most ``max_offset`` rows. The sort order must have no ties."""
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        if self.slice is None:
            return df.withColumns(dict(build_columns(key_window)))
        slice_window = Window.partitionBy(*self.keys, self.slice).orderBy(*self.order)

        def is_near_boundary(distance: int) -> Column:
            is_near_end = F.lead(F.lit(True), distance).over(slice_window).isNull()
            return (F.row_number().over(slice_window) <= distance) | is_near_end

        # Recompute rows near slice boundaries, using just enough context rows to include all their neighbours.
        flagged_df = df.withColumns(
            {
                **build_columns(slice_window),
                "_seam": is_near_boundary(max_offset),
                "_context": is_near_boundary(2 * max_offset),
            }
        )
        boundary_df = (
            flagged_df.filter("_context")
            .withColumns(dict(build_columns(key_window)))
            .filter("_seam")
        )
        return (
            flagged_df.filter(~F.col("_seam"))
            .unionByName(boundary_df)
            .drop("_seam", "_context")
        )

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running sum of ``value`` over the key's preceding rows, or 0 for its first row."""
        return self._before(
            df,
            F.sum(value),
            F.sum,
            output_col,
            lambda partials: sum(map(F.zeroifnull, partials)),
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of ``value`` over the key's preceding rows, or null for its first row."""
        return self._before(
            df,
            F.max(value),
            F.max,
            output_col,
            lambda partials: F.greatest(*partials, F.lit(None)),
        )

    def _before(
        self,
        df: DataFrame,
        agg_expr: Column,
        merge: Callable[[str], Column],
        output_col: str,
        combine: Callable[[list[Column]], Column],
    ) -> DataFrame:
        def preceding_window(
            keys: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            return (
                Window.partitionBy(*keys)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        if self.slice is None:
            return df.withColumn(
                output_col,
                combine([agg_expr.over(preceding_window(self.keys, self.order))]),
            )
        slice_keys = [*self.keys, self.slice]
        slice_aggs = df.groupBy(*slice_keys).agg(agg_expr.alias("_carry"))
        prefix_aggs = slice_aggs.withColumn(
            "_carry", merge("_carry").over(preceding_window(self.keys, [self.slice]))
        )
        running_agg = combine(
            [agg_expr.over(preceding_window(slice_keys, self.order)), F.col("_carry")]
        )
        return (
            lookup(df, prefix_aggs, slice_keys)
            .withColumn(output_col, running_agg)
            .drop("_carry")
        )


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], ranking: Sequence[str | Column]
) -> DataFrame:
    """Return the top row for each key, ordered by ``ranking`` descending with nulls last.

    Spark plans the rank filter as a window group limit that also runs before the shuffle, so each map task
    emits one row per key and hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, ranking))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def apply_ordered_by_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    *,
    tie_ranking: Sequence[str] = (),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform`` to the rows of each non-null key, slicing only hot keys.

    Keys with up to ``hot_key_rows`` rows use standard windows, which share one shuffle and one sort. Larger keys
    are range-partitioned into balanced slices regardless of their distribution, then materialized so that slice
    assignments are stable across task retries. If ``tie_ranking`` is given, rows that tie on ``order_cols`` are
    deduplicated, keeping the one with the highest ``tie_ranking`` values.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return (
            get_top_row_per_key(subset_df, [key, *order_cols], tie_ranking).drop(
                *tie_ranking
            )
            if tie_ranking
            else subset_df
        )

    def apply_unsliced(subset_df: DataFrame) -> DataFrame:
        return transform(
            deduplicate(subset_df.repartition(key)), Ordering([key], order_cols)
        )

    df = df.filter(F.isnotnull(key))
    hot_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > hot_key_rows).select(key),
        "hot-keys",
    )
    if hot_keys.rows == 0:
        return apply_unsliced(df)
    hot_df = deduplicate(
        lookup(df, hot_keys.read(), [key], "left_semi")
    ).repartitionByRange(key, *order_cols)
    sliced_df = materialize(
        hot_df.withColumn("_slice", F.spark_partition_id()), "slices"
    ).read()
    unsliced_result = apply_unsliced(lookup(df, hot_keys.read(), [key], "left_anti"))
    return unsliced_result.unionByName(
        transform(sliced_df, Ordering([key], order_cols, "_slice")).drop("_slice")
    )


def compute_exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the integer values at the given ascending ranks for each key.

    ``counts`` has one row per key and non-null ``value_col``, with its frequency in ``count``. Each function in
    ``rank_fns`` maps the key's total row count to a 1-based rank. Unlike ``percentile``, no task holds all of a
    key's distinct values: each slice has at most 4096.
    """
    sliced_df = counts.withColumn("_slice", F.shiftright(value_col, 12))
    cumulative_df = Ordering(keys, [value_col], "_slice").sum_before(
        sliced_df, F.col("count"), "_before"
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("_total"))
    running_count = F.col("_before") + F.col("count")
    quantile_exprs = [
        F.min(
            F.when(running_count >= rank_fn(F.col("_total")), F.col(value_col))
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return lookup(cumulative_df, totals, keys).groupBy(*keys).agg(*quantile_exprs)
