"""Streaming data quality monitors. ``watch`` returns the writer that updates a result table; ``read`` queries it.

Monitors do not use event-time watermarks, because rows can arrive months late and must still be counted. Results
are independent of input batching and ordering. A stream needs only the raw columns that its monitor reads.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.calendar import truncate_to_day
from tidemark.operators.audit import table_health
from tidemark.operators.checks import (
    add_rule_details,
    build_failure_count_exprs,
    unpivot_failure_counts,
)
from tidemark.operators.cleaning import clean
from tidemark.operators.frames import labelled, lookup, union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.scratch import temporary_tables
from tidemark.sources.table import Epoch
from tidemark.sources.zones import Zones
from tidemark.specs import References, RowCheck, TableSpec, rules_of
from tidemark.streaming.runner import for_each_batch


class DailyRuleCounts:
    """Count a table's row-level check failures by change date. State is one row of counters per day."""

    def __init__(self, zones: Zones, table: str) -> None:
        self.zones = zones
        self.spec = zones.domain.table(table)
        self.name = f"{self.spec.name}__DAILY_CHECKS"
        self.counts = zones.audit_table(self.name)

    def watch(self, raw_df: DataFrame) -> DataStreamWriter:
        rules = rules_of([self.spec], RowCheck)
        change_date = truncate_to_day(F.col(self.spec.change_column)).alias(
            "change_date"
        )
        pruned_spec = self.spec.only(
            [
                self.spec.change_column,
                *(name for rule in rules for name in rule.check.mentions),
            ]
        )
        counts_df = (
            clean(raw_df, pruned_spec)
            .groupBy(change_date)
            .agg(*build_failure_count_exprs(rules))
        )

        def write_batch(batch_df: DataFrame, epoch: Epoch) -> None:
            report_df = add_rule_details(
                unpivot_failure_counts(batch_df, rules, keep=["change_date"]), rules
            )
            columns = (
                "change_date",
                "check_type",
                "detail",
                "severity",
                "row_count",
                "fail_count",
                "status",
            )
            self.counts.replace(report_df.select(*columns))

        return for_each_batch(
            counts_df, self.zones, self.name, write_batch, mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the row count, failure count and status for each day and rule."""
        return self.counts.read()


class HealthBoard:
    """Track the health of each table from a stream of audit records. State is one row per table."""

    name = "HEALTH_BOARD"

    def __init__(self, zones: Zones) -> None:
        self.zones = zones
        self.board = KeyedTable.at(zones.audit_table(self.name), ["table_name"])

    def watch(self, audit_log_df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, epoch: Epoch) -> None:
            self.board.upsert(batch_df, ["loads"])

        return for_each_batch(
            table_health(audit_log_df),
            self.zones,
            self.name,
            write_batch,
            mode="update",
        )

    def read(self) -> DataFrame:
        """Return the load counts and latest load for each table."""
        return self.board.read()


class RepeatedKeys:
    """Detect duplicate keys using streaming state, without reading any stored table.

    State is one fixed-size, pre-aggregated entry per key, regardless of the number of duplicates. Arrival times
    are written only for duplicate keys.
    """

    def __init__(self, zones: Zones, table: str) -> None:
        self.zones = zones
        self.spec = zones.domain.table(table)
        self.name = f"{self.spec.name}__REPEATS"
        self.landings = zones.audit_table(self.name)

    def watch(self, raw_df: DataFrame) -> DataStreamWriter:
        arrivals_df = _select_key_arrival_times(raw_df, self.spec, self.spec.record_id)
        # "first_read" is an arrival time from the key's first micro-batch, not necessarily its earliest arrival.
        totals_df = (
            arrivals_df.withColumn("batch_time", F.current_timestamp())
            .groupBy("key")
            .agg(
                F.count("*").alias("rows"),
                F.min_by("landed_at", "batch_time").alias("first_read"),
            )
        )
        return _create_key_totals_writer(
            arrivals_df,
            totals_df.filter("rows > 1"),
            self.zones,
            self.name,
            self._store,
        )

    def read(self) -> DataFrame:
        """Return the row count and first two arrival times for each duplicate key, including the null key."""
        arrivals_df = (
            self.landings.read()
            .groupBy("key", "landing")
            .agg(F.sum("rows").alias("rows"))
        )
        arrival_rank = F.row_number().over(Window.partitionBy("key").orderBy("landing"))
        first_two_df = (
            arrivals_df.dropna(subset="landing")
            .withColumn("place", arrival_rank)
            .filter("place <= 2")
        )
        second_arrival_df = (
            first_two_df.filter("place = 2 OR rows > 1")
            .groupBy("key")
            .agg(F.min("landing").alias("repeated_at"))
        )
        totals_df = arrivals_df.groupBy("key").agg(
            F.sum("rows").alias("row_count"), F.min("landing").alias("first_landed_at")
        )
        return lookup(totals_df, second_arrival_df, ["key"]).withColumnRenamed(
            "key", self.spec.record_id
        )

    def _store(
        self, batch_df: DataFrame, duplicates_df: DataFrame, epoch: Epoch
    ) -> None:
        matched_df = salted_join(
            batch_df,
            duplicates_df.select("key"),
            ["key"],
            "left_semi",
            nulls_match=True,
        )
        arrivals_df = matched_df.groupBy(
            "key", F.col("landed_at").alias("landing")
        ).agg(F.count("*").alias("rows"))
        # If a key had exactly one earlier row, that row was not a duplicate on arrival and must be written now.
        signed_counts_df = union_all(
            [duplicates_df, arrivals_df.select("key", (-F.col("rows")).alias("rows"))]
        )
        previous_totals_df = signed_counts_df.groupBy("key").agg(
            F.max("first_read"), F.sum("rows").alias("rows")
        )
        self.landings.append(
            arrivals_df.union(previous_totals_df.filter("rows = 1")), epoch
        )


class LateParents:
    """Detect child rows whose parent is missing or arrived more than a grace period after the child.

    A stream-stream join would buffer every row from both sides. Instead, state holds each key's earliest parent
    arrival and whether it has children. Each micro-batch appends results only for its own keys: children that are
    currently violations, and parents that may resolve earlier ones. A parent's earliest arrival time can only
    decrease, so a valid child never becomes a violation.
    """

    def __init__(
        self,
        zones: Zones,
        table: str,
        reference: References,
        grace: timedelta = timedelta(hours=24),
    ) -> None:
        self.zones = zones
        self.spec = zones.domain.table(table)
        self.reference = reference
        self.grace = grace
        self.name = f"{self.spec.name}__{reference.subject}__UNMET"
        self.unmet = zones.audit_table(self.name)

    def watch(self, child_df: DataFrame, parent_df: DataFrame) -> DataStreamWriter:
        parent_spec = self.zones.domain.table(self.reference.parent_table)
        combined_df = labelled(
            _select_key_arrival_times(child_df, self.spec, self.reference.column),
            is_parent=False,
        ).union(
            labelled(
                _select_key_arrival_times(
                    parent_df, parent_spec, self.reference.parent_column
                ),
                is_parent=True,
            )
        )
        arrivals_df = combined_df.dropna()
        is_parent = F.col("is_parent")
        totals_df = arrivals_df.groupBy("key").agg(
            F.min(F.when(is_parent, F.col("landed_at"))).alias("parent_landed_at"),
            F.bool_or(~is_parent).alias("has_children"),
        )
        return _create_key_totals_writer(
            arrivals_df,
            totals_df.filter("has_children"),
            self.zones,
            self.name,
            self._store,
        )

    def read(self) -> DataFrame:
        """Return the violation count, first violation time and parent arrival time (if any) per violating key."""
        candidates_df = self.unmet.read()
        parent_df = candidates_df.groupBy("key").agg(
            F.min("parent_landed_at").alias("parent_landed_at")
        )
        child_df = salted_join(
            candidates_df.filter("NOT is_parent").drop("parent_landed_at"),
            parent_df,
            ["key"],
        )
        violations_by_key = child_df.filter(self._is_unmet()).groupBy(
            F.col("key").alias(self.reference.column)
        )
        return violations_by_key.agg(
            F.sum("rows").alias("violating_rows"),
            F.min("landed_at").alias("first_violation_at"),
            F.min("parent_landed_at").alias("parent_landed_at"),
        )

    def _store(self, batch_df: DataFrame, totals_df: DataFrame, epoch: Epoch) -> None:
        is_earliest = F.col("landed_at") == F.col("parent_landed_at")
        is_candidate = F.when(F.col("is_parent"), is_earliest).otherwise(
            self._is_unmet()
        )
        candidates_df = salted_join(batch_df, totals_df, ["key"]).filter(is_candidate)
        counts_df = candidates_df.groupBy(
            "key", "is_parent", "landed_at", "parent_landed_at"
        ).agg(F.count("*").alias("rows"))
        self.unmet.append(counts_df, epoch)

    def _is_unmet(self) -> Column:
        return F.isnull("parent_landed_at") | (
            F.col("parent_landed_at") > F.col("landed_at") + self.grace
        )


def _create_key_totals_writer(
    df: DataFrame,
    totals_df: DataFrame,
    zones: Zones,
    name: str,
    write_batch: Callable[[DataFrame, DataFrame, Epoch], None],
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with each micro-batch's rows and the running totals for its keys."""

    def split_batch(batch_df: DataFrame, epoch: Epoch) -> None:
        with temporary_tables(zones.spark) as materialize:
            staged_df = materialize(batch_df).read()
            write_batch(
                staged_df.filter("NOT is_total").select(df.columns),
                staged_df.filter("is_total").select(totals_df.columns),
                epoch,
            )

    combined_df = union_all(
        [labelled(df, is_total=False), labelled(totals_df, is_total=True)]
    )
    return for_each_batch(combined_df, zones, name, split_batch, mode="update")


def _select_key_arrival_times(
    raw_df: DataFrame, spec: TableSpec, column: str
) -> DataFrame:
    """Select the cleaned ``column`` as ``key`` and the row's arrival time as ``landed_at``."""
    arrival_time = F.col(spec.arrival_column).alias("landed_at")
    return clean(raw_df, spec.only([column]), keep=[arrival_time]).select(
        F.col(column).alias("key"), "landed_at"
    )
