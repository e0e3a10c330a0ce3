"""Health reports for the loads, tables, batches and runs in the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import truncate_to_day, hour_of
from tidemark.operators import audit
from tidemark.plans.loader import load_tables
from tidemark.rentals.quality.checks import run_gate_on_audit_log
from tidemark.rentals.raw import RawTables, create_empty_zones
from tidemark.rentals.tables import INSPECTION, PROPERTY, RESIDENT
from tidemark.sources.audit_log import AUDIT_SCHEMA
from tidemark.sources.views import build_optional_path_query, create_view
from tidemark.sources.zones import DEFAULT_ENVIRONMENT
from tidemark.specs.batch import Batch


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged load with its health status, date, hour and recency rank, for dashboards, alerts and retries.

    Also registers the temporary view ``audit_summary``, which rereads the audit log on every query, even if the log is
    created after the view.
    """
    raw_tables = RawTables(spark, folder)
    audit_query = build_optional_path_query(
        spark, AUDIT_SCHEMA, raw_tables.audit_log_path
    )
    create_view(
        spark,
        "audit_summary",
        audit.build_summary_query(f"({audit_query})"),
        temporary=True,
    )
    return audit.summarize_loads(raw_tables.audit_log())


def audit_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged load's health status with the pipeline status and row count it is derived from."""
    audit_df = RawTables(spark, folder).audit_log()
    return audit_df.select(
        "audit_id",
        "pipeline_status",
        "rows_loaded",
        audit.health_status().alias("health_status"),
    )


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start date and hour of each logged load."""
    started_at = F.col("started_at")
    audit_df = RawTables(spark, folder).audit_log()
    return audit_df.select(
        "audit_id",
        started_at,
        truncate_to_day(started_at).alias("load_date"),
        hour_of(started_at).alias("load_hour"),
    )


def audit_recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the logged loads of each table, latest first."""
    summary_df = audit.summarize_loads(RawTables(spark, folder).audit_log())
    return summary_df.select("audit_id", "table_name", "started_at", "recency_rank")


def audit_retry_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables whose latest load failed, for use in a selective rerun.

    A load with a null start time counts as the latest. If several loads tie, the table is included if any failed.
    """
    return audit.retry_candidates(RawTables(spark, folder).audit_log())


def audit_health_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Count loads by health status per table and day, with subtotals per table and per day and a grand total.

    ``level`` distinguishes subtotal rows from the group of loads with a null start date.
    """
    return audit.health_dashboard(RawTables(spark, folder).audit_log())


def audit_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each batch succeeded, recovered through retries, or still has failed tables.

    Retries reuse the batch id, so each table's status comes from its latest load within the batch.
    """
    return audit.batch_outcomes(RawTables(spark, folder).audit_log())


def run_manifest(
    spark: SparkSession, folder: str, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return one manifest row per logged run, with its batch, environment and completion time.

    Downstream jobs wait for this row as a completion marker. A retried batch has one row per invocation.
    """
    return audit.run_manifests(RawTables(spark, folder).audit_log(), environment)


def audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stored copy of the audit log after loading properties and residents in a new batch."""
    raw_tables = RawTables(spark, folder)
    zones = create_empty_zones(spark)
    zones.audit_log.table.append(raw_tables.audit_log())
    load_tables(
        zones, Batch("b1"), [PROPERTY.name, RESIDENT.name], source=raw_tables.of
    )
    audit_df = zones.audit_log.read()
    return audit_df.select(
        "batch_id",
        "table_name",
        "load_strategy",
        "rows_loaded",
        "pipeline_status",
        "error_message",
    )


def audit_mark_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stored copy of the audit log after marking manual inspection loads with their failed checks."""
    audit_df = run_gate_on_audit_log(RawTables(spark, folder), [INSPECTION.name])
    return audit_df.select(
        "audit_id", "batch_id", "table_name", "pipeline_status", "error_message"
    )
