"""Incidents and alerts derived from the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.calendar import timestamp_ntz_literal, whole_seconds_between
from tidemark.operators.audit import CHECK_FAILURE_PREFIX, SUCCESS, is_failed_load
from tidemark.operators.ordered import HOT_KEY_ROWS, Ordering, apply_ordered_by_key

LOAD_ORDER = ("started_at", "audit_id")

# In a failure summary, ", " delimits both tokens and the columns of a composite key. A delimited
# segment starts a new token if it contains exactly two colons.
_TOKEN_FIELD_PATTERN = r"(?:(?!, )[^:])*+"
_TOKEN_START_PATTERN = rf"(?={_TOKEN_FIELD_PATTERN}:{_TOKEN_FIELD_PATTERN}:{_TOKEN_FIELD_PATTERN}(?:, |\z))"


def failure_streaks(
    audit_log: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per streak of consecutive failed loads of a table, with the time to the next non-failed load."""

    def build_boundary_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "opens": ~F.lag("failed", default=False).over(window),
            "closes": ~F.lead("failed", default=False).over(window),
            "next_start": F.lead("started_at").over(window),
        }

    def build_end_column(window: WindowSpec) -> dict[str, Column]:
        end = F.struct("position", "next_start")
        return {"end": F.when(F.col("closes"), end).otherwise(F.lead(end).over(window))}

    def find_streaks(loads: DataFrame, ordering: Ordering) -> DataFrame:
        indexed_df = ordering.neighbours(
            ordering.sum_before(loads, F.lit(1), "position"), 1, build_boundary_columns
        )
        # After filtering to streak boundaries, a streak's last load directly follows its first.
        boundaries = ordering.neighbours(
            indexed_df.filter("failed AND (opens OR closes)"), 1, build_end_column
        )
        return boundaries.filter("opens").select(
            "table_name",
            F.col("audit_id").alias("first_audit_id"),
            F.col("started_at").alias("failed_from"),
            (F.col("end.position") - F.col("position") + 1).alias("failed_loads"),
            F.col("end.next_start").alias("recovered_at"),
            whole_seconds_between(F.col("started_at"), F.col("end.next_start")).alias(
                "outage_seconds"
            ),
        )

    started_loads = audit_log.filter(F.isnotnull("started_at")).select(
        "table_name", *LOAD_ORDER, is_failed_load().alias("failed")
    )
    return apply_ordered_by_key(
        started_loads, "table_name", LOAD_ORDER, find_streaks, hot_key_rows=hot_key_rows
    )


def freshness_alerts(
    audit_log: DataFrame, as_of: datetime, max_age: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Classify each table's freshness as ``NEVER`` loaded, ``STALE``, ``NO_DATA`` (recent loads were empty) or ``OK``."""
    completed_at = F.col("completed_at")
    is_successful = (F.col("pipeline_status") == SUCCESS) & (
        completed_at <= timestamp_ntz_literal(as_of)
    )
    latest_df = audit_log.groupBy("table_name").agg(
        F.max(F.when(is_successful, completed_at)).alias("last_success_at"),
        F.max(F.when(is_successful & (F.col("rows_loaded") > 0), completed_at)).alias(
            "last_data_at"
        ),
    )
    freshness_cutoff = timestamp_ntz_literal(as_of - max_age)
    alert = (
        F.when(F.isnull("last_success_at"), "NEVER")
        .when(F.col("last_success_at") < freshness_cutoff, "STALE")
        .when(F.col("last_data_at") >= freshness_cutoff, "OK")
        .otherwise("NO_DATA")
    )
    return latest_df.withColumn("alert", alert)


def volume_anomalies(
    audit_log: DataFrame,
    history: int = 14,
    factor: float = 5,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return successful loads whose row count is more than ``factor`` times above or below the baseline.

    The baseline is the median row count of the table's previous ``history`` successful loads.
    """

    def collect_recent_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": F.sort_array(
                F.collect_list("rows_loaded").over(window.rowsBetween(-history, -1))
            )
        }

    def add_baseline(loads: DataFrame, ordering: Ordering) -> DataFrame:
        lower, upper = (
            F.get("recent", index).cast("double")
            for index in ((history - 1) // 2, history // 2)
        )
        full_history_df = ordering.neighbours(
            loads, history, collect_recent_counts
        ).filter(F.size("recent") == history)
        return full_history_df.withColumn("baseline_rows", (lower + upper) / 2).drop(
            "recent"
        )

    successful_loads = audit_log.filter(F.col("pipeline_status") == SUCCESS).dropna(
        subset=["started_at", "rows_loaded"]
    )
    loads = successful_loads.select(
        "audit_id", "table_name", "started_at", "rows_loaded"
    )
    row_count = F.col("rows_loaded").cast("double")
    baseline = F.col("baseline_rows")
    anomaly = F.when(row_count > baseline * factor, "SPIKE").when(
        row_count * factor < baseline, "DROP"
    )
    baseline_df = apply_ordered_by_key(
        loads, "table_name", LOAD_ORDER, add_baseline, hot_key_rows=hot_key_rows
    )
    return baseline_df.withColumn("anomaly", anomaly).filter(F.isnotnull("anomaly"))


def failure_causes(audit_log: DataFrame) -> DataFrame:
    """Count failed loads per table and check, with the times of the first and last failure.

    An error message lists the failures of the whole run, so only tokens for the row's own table are counted. A failed
    load with no matching token gets the check type ``other``.
    """
    message = F.col("error_message")
    summary = F.when(
        message.startswith(CHECK_FAILURE_PREFIX),
        F.substr(message, F.lit(len(CHECK_FAILURE_PREFIX) + 1)),
    )
    tokens = F.filter(
        F.split(summary, f", {_TOKEN_START_PATTERN}"),
        lambda token: token.rlike(rf"\A{_TOKEN_START_PATTERN}")
        & (F.substring_index(token, ":", 1) == F.col("table_name")),
    )
    causes = audit_log.filter(is_failed_load()).withColumn(
        "token", F.explode_outer(F.array_distinct(tokens))
    )
    parts = F.split("token", ":", 3)
    return causes.groupBy(
        "table_name",
        F.coalesce(F.get(parts, 1), F.lit("other")).alias("check_type"),
        F.get(parts, 2).alias("column_names"),
    ).agg(
        F.count("*").alias("failed_loads"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
